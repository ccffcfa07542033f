SELECT *, CAST(row_number() OVER (
  PARTITION BY key_1, key_2 ORDER BY seq DESC NULLS LAST, change_id DESC) AS INTEGER) AS version_rank
FROM change_feed WHERE op IS NOT NULL
