SELECT snapshot, key_type, branch, account, holder_type, status, key_value, registered_at
FROM (SELECT *, row_number() OVER (
  PARTITION BY key_value
  ORDER BY snapshot DESC, status DESC NULLS LAST, registered_at DESC NULLS LAST, branch DESC, account DESC) AS rn
  FROM payment_keys) t WHERE rn = 1
