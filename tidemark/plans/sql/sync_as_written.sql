WITH feed AS (
  SELECT change_id, key_1, key_2, status, NULLIF(created, '') AS created, op, batch
  FROM change_feed WHERE op IS NOT NULL
),
u AS (SELECT * FROM feed WHERE op <> 'D'),
d AS (SELECT * FROM feed WHERE op = 'D'),
hit AS (
  SELECT batch, key_1, key_2, created FROM u
  UNION ALL
  SELECT dk.batch, dk.key_1, dk.key_2, dp.created
  FROM (SELECT DISTINCT batch, key_1, key_2 FROM d) dk
  JOIN (SELECT DISTINCT batch, created FROM d) dp ON dk.batch = dp.batch
)
SELECT u.change_id, u.key_1, u.key_2, u.status, u.created, u.batch AS source_batch
FROM u
WHERE NOT EXISTS (
  SELECT 1 FROM hit h
  WHERE h.batch > u.batch AND h.key_1 = u.key_1 AND h.key_2 = u.key_2
    AND h.created IS NOT DISTINCT FROM u.created)
