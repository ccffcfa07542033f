WITH target AS (
WITH feed AS (
  SELECT change_id, key_1, key_2, status, NULLIF(created, '') AS created, op, seq, batch
  FROM change_feed WHERE op IS NOT NULL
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
)
SELECT u.change_id, u.key_1, u.key_2, u.status, u.created, u.batch AS source_batch
FROM u
WHERE NOT EXISTS (
  SELECT 1 FROM hit h
  WHERE h.batch > u.batch
    AND h.key_1 IS NOT DISTINCT FROM u.key_1 AND h.key_2 IS NOT DISTINCT FROM u.key_2
    AND h.created IS NOT DISTINCT FROM u.created)
),
ranked AS (
  SELECT *, first_value(change_id) OVER w AS newest_id, first_value(created) OVER w AS current_created,
         first_value(source_batch) OVER w AS current_batch
  FROM target
  WINDOW w AS (PARTITION BY key_1, key_2 ORDER BY source_batch DESC, change_id DESC)
)
SELECT change_id, key_1, key_2, status, created, source_batch, current_created, current_batch
FROM ranked WHERE change_id <> newest_id
