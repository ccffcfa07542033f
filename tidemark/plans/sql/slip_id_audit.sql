WITH combos AS (
  SELECT DISTINCT slip_id, bank, product, packed_account, slip_number, seq_no, registered FROM issued_slips
),
sharing AS (
  SELECT slip_id, count(DISTINCT (bank, product, packed_account, slip_number, seq_no)) AS n FROM combos GROUP BY slip_id
),
checked AS (
  SELECT c.*, coalesce(c.slip_id = CAST(bank AS VARCHAR) || '-' || CAST(product AS VARCHAR) || '-' ||
         CAST(packed_account AS VARCHAR) || '-' || CAST(slip_number AS VARCHAR) || '-' ||
         strftime(registered, '%Y-%m-%d'), false) AS pattern_ok,
         s.n > 1 AS shared
  FROM combos c JOIN sharing s USING (slip_id)
)
SELECT * FROM checked WHERE NOT pattern_ok OR shared
