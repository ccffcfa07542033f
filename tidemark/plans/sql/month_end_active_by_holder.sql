WITH ends AS (
  SELECT CAST(date_trunc('month', snapshot) AS DATE) AS month, max(snapshot) AS snapshot
  FROM payment_keys GROUP BY 1
),
per_key AS (
  SELECT e.month, k.key_value, min(upper(trim(k.holder_type))) AS holder
  FROM payment_keys k JOIN ends e ON k.snapshot = e.snapshot WHERE k.status = 10
  GROUP BY 1, 2
)
SELECT month, holder, count(*) AS active_keys FROM per_key GROUP BY 1, 2
