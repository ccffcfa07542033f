WITH d AS (SELECT DISTINCT * FROM change_feed WHERE op = 'D')
SELECT d.change_id, d.key_1, d.key_2, d.batch, NULLIF(d.created, '') AS created
FROM d
WHERE NOT EXISTS (
  SELECT 1 FROM change_feed l
  WHERE l.op IS NOT NULL AND l.op <> 'D'
    AND l.key_1 IS NOT DISTINCT FROM d.key_1 AND l.key_2 IS NOT DISTINCT FROM d.key_2
    AND (l.batch < d.batch
         OR (l.batch = d.batch AND (
               (l.seq IS NULL AND d.seq IS NOT NULL)
            OR (l.seq IS NULL AND d.seq IS NULL AND l.change_id < d.change_id)
            OR (l.seq IS NOT NULL AND d.seq IS NOT NULL AND
                (l.seq < d.seq OR (l.seq = d.seq AND l.change_id < d.change_id)))))))
