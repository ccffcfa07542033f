WITH d AS (SELECT DISTINCT * FROM change_feed),
r AS (
  SELECT change_id, batch,
    CASE
      WHEN key_1 IS NULL OR key_2 IS NULL THEN 'null_key'
      WHEN op IS NULL THEN 'null_op'
      WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
      WHEN seq IS NULL THEN 'null_seq'
      WHEN op <> 'D' AND (created IS NULL OR NOT regexp_full_match(created, '\d{4}-\d{2}-\d{2}')
                          OR try_strptime(created, '%Y-%m-%d') IS NULL) THEN 'bad_created'
    END AS reason
  FROM d
)
SELECT change_id, reason, batch FROM r WHERE reason IS NOT NULL
