WITH f AS (
  SELECT key_value, min(snapshot) AS snapshot FROM payment_keys GROUP BY 1
),
t AS (
  SELECT f.key_value, f.snapshot, min(k.key_type) AS key_type
  FROM f JOIN payment_keys k ON k.key_value = f.key_value AND k.snapshot = f.snapshot
  GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', snapshot) AS DATE) AS month, key_type, count(*) AS new_keys
FROM t GROUP BY 1, 2
