WITH owners AS (
  SELECT key_value, snapshot, branch, account FROM (
    SELECT *, row_number() OVER (
      PARTITION BY key_value, snapshot
      ORDER BY status DESC NULLS LAST, registered_at DESC NULLS LAST, branch DESC, account DESC) AS rn
    FROM payment_keys) t WHERE rn = 1
),
w AS (
  SELECT key_value, snapshot,
         lag(branch) OVER k AS old_branch, lag(account) OVER k AS old_account,
         branch AS new_branch, account AS new_account,
         row_number() OVER k AS n
  FROM owners
  WINDOW k AS (PARTITION BY key_value ORDER BY snapshot)
)
SELECT key_value, snapshot, old_branch, old_account, new_branch, new_account FROM w
WHERE n > 1 AND (old_branch IS DISTINCT FROM new_branch OR old_account IS DISTINCT FROM new_account)
