WITH c AS (
  SELECT key_1, count(DISTINCT change_id) AS changes
  FROM change_feed WHERE key_1 IS NOT NULL GROUP BY key_1
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, key_1) AS INTEGER) AS position, key_1, changes
FROM c ORDER BY changes DESC, key_1 LIMIT 20
