WITH keys AS (
WITH ends AS (
  SELECT CAST(date_trunc('month', snapshot) AS DATE) AS month, max(snapshot) AS snapshot
  FROM payment_keys GROUP BY 1
),
ranked AS (
  SELECT e.month, k.*, row_number() OVER (
    PARTITION BY e.month, k.key_value
    ORDER BY k.registered_at DESC NULLS LAST, k.branch DESC, k.account DESC) AS rn
  FROM payment_keys k JOIN ends e ON k.snapshot = e.snapshot WHERE k.status = 10
)
SELECT month, key_value, key_type, branch, account, holder_type, registered_at FROM ranked WHERE rn = 1
), slips AS (
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bank, product, packed_account, slip_number, seq_no
      ORDER BY batch DESC, amount DESC NULLS LAST, slip_id DESC) AS rn
    FROM issued_slips) t WHERE rn = 1
)
SELECT slip_id, bank, product, packed_account, slip_number, seq_no, amount, registered, batch FROM cur
),
placed AS (
  SELECT CAST(date_trunc('month', registered) AS DATE) AS month,
    TRY_CAST(CASE WHEN length(p) > 7 THEN left(p, length(p) - 7) END AS INTEGER) AS branch,
    TRY_CAST(right(p, 7) AS INTEGER) AS account, amount
  FROM (SELECT *, CAST(packed_account AS VARCHAR) AS p FROM slips) s
),
both_sides AS (
  SELECT month, branch, account, 1 AS slip, amount, 0 AS active FROM placed
  UNION ALL SELECT month, branch, account, 0, NULL, 1 FROM keys
)
SELECT month, branch, account, CAST(sum(slip) AS BIGINT) AS slips,
  CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount, CAST(sum(active) AS BIGINT) AS active_keys
FROM both_sides GROUP BY ALL
