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
),
old_state AS (
  SELECT u.change_id, u.key_1, u.key_2, u.status, u.created
  FROM u
  WHERE u.batch <= '2024-03-31' AND NOT EXISTS (
    SELECT 1 FROM hit h
    WHERE h.batch > u.batch AND h.batch <= '2024-03-31'
      AND h.key_1 IS NOT DISTINCT FROM u.key_1 AND h.key_2 IS NOT DISTINCT FROM u.key_2
      AND h.created IS NOT DISTINCT FROM u.created)
),
new_state AS (
  SELECT u.change_id, u.key_1, u.key_2, u.status, u.created
  FROM u
  WHERE u.batch <= '2024-06-30' AND NOT EXISTS (
    SELECT 1 FROM hit h
    WHERE h.batch > u.batch AND h.batch <= '2024-06-30'
      AND h.key_1 IS NOT DISTINCT FROM u.key_1 AND h.key_2 IS NOT DISTINCT FROM u.key_2
      AND h.created IS NOT DISTINCT FROM u.created)
)
SELECT coalesce(n.key_1, o.key_1) AS key_1, coalesce(n.key_2, o.key_2) AS key_2,
       CASE WHEN n.change_id IS NOT NULL THEN n.created ELSE o.created END AS created,
       CASE WHEN o.change_id IS NOT NULL AND n.change_id IS NOT NULL THEN 'changed'
            WHEN n.change_id IS NOT NULL THEN 'added' ELSE 'removed' END AS kind,
       o.status AS old_status, n.status AS new_status,
       o.change_id AS old_change_id, n.change_id AS new_change_id
FROM old_state o FULL OUTER JOIN new_state n
  ON o.key_1 IS NOT DISTINCT FROM n.key_1 AND o.key_2 IS NOT DISTINCT FROM n.key_2
 AND o.created IS NOT DISTINCT FROM n.created
WHERE o.change_id IS DISTINCT FROM n.change_id
