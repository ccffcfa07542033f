WITH feed AS (
  SELECT change_id, key_1, key_2, status, NULLIF(created, '') AS created, op, seq, batch
  FROM change_feed WHERE op IS NOT NULL
),
d AS (SELECT * FROM feed WHERE op = 'D'),
kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY key_1, key_2, created ORDER BY batch DESC) AS latest
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch, key_1, key_2 ORDER BY seq DESC NULLS LAST, change_id DESC) AS rn
    FROM feed WHERE op <> 'D')
  WHERE rn = 1
),
old AS (SELECT * FROM kept WHERE latest = 1),
live AS (
  SELECT *, row_number() OVER (
    PARTITION BY key_1, key_2, created ORDER BY batch DESC) AS latest
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch, key_1, key_2 ORDER BY seq DESC NULLS LAST, change_id DESC) AS rn
    FROM feed)
  WHERE rn = 1 AND op <> 'D'
),
new AS (
  SELECT * FROM live l WHERE latest = 1 AND NOT EXISTS (
    SELECT 1 FROM d k JOIN (SELECT DISTINCT batch, created FROM d) p ON k.batch = p.batch
    WHERE k.batch > l.batch AND k.key_1 IS NOT DISTINCT FROM l.key_1
      AND k.key_2 IS NOT DISTINCT FROM l.key_2 AND p.created IS NOT DISTINCT FROM l.created)
)
SELECT o.key_1, o.key_2, o.created,
       CASE WHEN n.change_id IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       o.change_id AS old_change_id, o.status AS old_status,
       n.change_id AS new_change_id, n.status AS new_status
FROM old o LEFT JOIN new n ON o.key_1 IS NOT DISTINCT FROM n.key_1
  AND o.key_2 IS NOT DISTINCT FROM n.key_2 AND o.created IS NOT DISTINCT FROM n.created
WHERE o.change_id IS DISTINCT FROM n.change_id
