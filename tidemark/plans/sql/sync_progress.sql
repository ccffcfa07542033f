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
batches AS (SELECT DISTINCT batch FROM change_feed),
sizes AS (
  SELECT x.batch, count(u.change_id) AS target_rows
  FROM batches x LEFT JOIN u ON u.batch <= x.batch AND NOT EXISTS (
    SELECT 1 FROM hit h
    WHERE h.batch > u.batch AND h.batch <= x.batch
      AND h.key_1 IS NOT DISTINCT FROM u.key_1 AND h.key_2 IS NOT DISTINCT FROM u.key_2
      AND h.created IS NOT DISTINCT FROM u.created)
  GROUP BY x.batch
),
tomb AS (SELECT batch, count(DISTINCT change_id) AS n FROM d GROUP BY batch),
ups AS (SELECT batch, count(*) AS n FROM u GROUP BY batch),
parts AS (
  SELECT batch, count(DISTINCT coalesce(created, '<null>')) AS n
  FROM (SELECT batch, created FROM u UNION ALL SELECT batch, created FROM d) GROUP BY batch
)
SELECT s.batch, s.target_rows, coalesce(t.n, 0) AS tombstones, coalesce(p.n, 0) AS upserts,
       coalesce(q.n, 0) AS touched_partitions
FROM sizes s LEFT JOIN tomb t ON t.batch = s.batch LEFT JOIN ups p ON p.batch = s.batch
LEFT JOIN parts q ON q.batch = s.batch
