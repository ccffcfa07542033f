WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bank, product, packed_account, slip_number, seq_no
      ORDER BY batch DESC, amount DESC NULLS LAST, slip_id DESC) AS rn
    FROM issued_slips) t WHERE rn = 1
)
SELECT slip_id, bank, product, packed_account, slip_number, seq_no, amount, registered, batch FROM cur
