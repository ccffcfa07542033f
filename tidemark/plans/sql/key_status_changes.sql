WITH s AS (
  SELECT key_value, snapshot, max(status) AS status FROM payment_keys GROUP BY 1, 2
),
w AS (
  SELECT key_value, snapshot, lag(status) OVER (PARTITION BY key_value ORDER BY snapshot) AS old_status,
         status AS new_status, row_number() OVER (PARTITION BY key_value ORDER BY snapshot) AS n
  FROM s
)
SELECT key_value, snapshot, old_status, new_status FROM w
WHERE n > 1 AND old_status IS DISTINCT FROM new_status
