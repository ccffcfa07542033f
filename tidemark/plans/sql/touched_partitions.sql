WITH ranked AS (
  SELECT batch, op, NULLIF(created, '') AS created, row_number() OVER (
    PARTITION BY batch, key_1, key_2 ORDER BY seq DESC NULLS LAST, change_id DESC) AS rn
  FROM change_feed WHERE op IS NOT NULL
)
SELECT DISTINCT batch, created FROM ranked WHERE op = 'D' OR (rn = 1 AND op <> 'D')
