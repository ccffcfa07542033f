WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bank, product, packed_account, slip_number, seq_no
      ORDER BY batch DESC, amount DESC NULLS LAST, slip_id DESC) AS rn
    FROM issued_slips) t WHERE rn = 1
)
SELECT registered, CASE WHEN length(CAST(packed_account AS VARCHAR)) > 7 THEN TRY_CAST(
  left(CAST(packed_account AS VARCHAR), length(CAST(packed_account AS VARCHAR)) - 7) AS INTEGER) END AS branch, count(*) AS slips, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount FROM cur GROUP BY 1, 2
