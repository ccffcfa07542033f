WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY key_1, key_2 ORDER BY seq DESC NULLS LAST, change_id DESC) AS rn
  FROM change_feed WHERE op IS NOT NULL
)
SELECT change_id, key_1, key_2, status, created, op, seq, batch, detail
FROM ranked WHERE rn = 1 AND op <> 'D'
