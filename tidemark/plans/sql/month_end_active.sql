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
