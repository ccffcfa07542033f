WITH days AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place, lead(snapshot) OVER (ORDER BY snapshot) AS next_day
  FROM (SELECT DISTINCT snapshot FROM payment_keys) d
),
seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key_value, snapshot
      ORDER BY status DESC NULLS LAST, registered_at DESC NULLS LAST, branch DESC NULLS LAST,
        account DESC NULLS LAST, key_type DESC NULLS LAST, holder_type DESC NULLS LAST) AS rn
    FROM payment_keys) k JOIN days USING (snapshot)
  WHERE rn = 1
),
numbered AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY key_value, key_type, branch, account, holder_type, status ORDER BY place) AS run
  FROM seen
)
SELECT key_value, key_type, branch, account, holder_type, status,
  min(snapshot) AS valid_from, arg_max(struct_pack(d := next_day), place).d AS valid_to
FROM numbered GROUP BY key_value, key_type, branch, account, holder_type, status, run
