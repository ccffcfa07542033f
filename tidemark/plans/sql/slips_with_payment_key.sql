WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bank, product, packed_account, slip_number, seq_no
      ORDER BY batch DESC, amount DESC NULLS LAST, slip_id DESC) AS rn
    FROM issued_slips) t WHERE rn = 1
)
, ends AS (
  SELECT CAST(date_trunc('month', snapshot) AS DATE) AS month, max(snapshot) AS snapshot
  FROM payment_keys GROUP BY 1
),
active AS (
  SELECT DISTINCT e.month, k.branch, k.account
  FROM payment_keys k JOIN ends e ON k.snapshot = e.snapshot WHERE k.status = 10
),
s AS (
  SELECT CAST(date_trunc('month', registered) AS DATE) AS month, CASE WHEN length(CAST(packed_account AS VARCHAR)) > 7 THEN TRY_CAST(
  left(CAST(packed_account AS VARCHAR), length(CAST(packed_account AS VARCHAR)) - 7) AS INTEGER) END AS branch,
         TRY_CAST(right(CAST(packed_account AS VARCHAR), 7) AS INTEGER) AS account, amount FROM cur
)
SELECT s.month, count(*) AS slips, count(a.month) AS slips_with_key,
       CAST(sum(CASE WHEN a.month IS NOT NULL THEN s.amount END) AS DECIMAL(25,2)) AS amount_with_key
FROM s LEFT JOIN active a ON a.month = s.month AND a.branch = s.branch AND a.account = s.account
GROUP BY s.month
