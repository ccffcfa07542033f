WITH feed AS (
  SELECT change_id, key_1, key_2, status, NULLIF(created, '') AS created, op, seq, batch
  FROM change_feed WHERE op IS NOT NULL
    AND batch <= '2024-04-01'
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch, key_1, key_2 ORDER BY seq DESC NULLS LAST, change_id DESC) AS rn
  FROM feed
),
u AS (SELECT * FROM ranked WHERE rn = 1 AND op <> 'D'),
d AS (SELECT * FROM feed WHERE op = 'D'),
hit AS (
  SELECT batch, key_1, key_2, created FROM u
  UNION ALL
  SELECT dk.batch, dk.key_1, dk.key_2, dp.created
  FROM (SELECT DISTINCT batch, key_1, key_2 FROM d) dk
  JOIN (SELECT DISTINCT batch, created FROM d) dp ON dk.batch = dp.batch
),
start AS (
  SELECT u.change_id, u.key_1, u.key_2, u.status, u.created, u.batch AS source_batch
  FROM u
  WHERE u.batch <= '2024-03-31' AND NOT EXISTS (
    SELECT 1 FROM hit h
    WHERE h.batch > u.batch AND h.batch <= '2024-03-31'
      AND h.key_1 IS NOT DISTINCT FROM u.key_1 AND h.key_2 IS NOT DISTINCT FROM u.key_2
      AND h.created IS NOT DISTINCT FROM u.created)
),
ub AS (
  SELECT change_id, key_1, key_2, status, created, batch AS source_batch
  FROM u WHERE batch = '2024-04-01'
),
db AS (SELECT * FROM d WHERE batch = '2024-04-01')
SELECT s.* FROM start s
WHERE NOT (
  EXISTS (SELECT 1 FROM db WHERE db.key_1 IS NOT DISTINCT FROM s.key_1
                             AND db.key_2 IS NOT DISTINCT FROM s.key_2)
  AND EXISTS (SELECT 1 FROM db WHERE db.created IS NOT DISTINCT FROM s.created))
