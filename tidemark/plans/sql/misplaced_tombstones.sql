WITH rows AS (
  SELECT DISTINCT change_id, key_1, key_2, NULLIF(created, '') AS created, op, seq, batch
  FROM change_feed WHERE op IS NOT NULL
),
ordered AS (
  SELECT *, last_value(CASE WHEN op <> 'D' THEN {'c': created} END IGNORE NULLS) OVER (
    PARTITION BY key_1, key_2 ORDER BY batch, seq ASC NULLS FIRST, change_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM rows
)
SELECT change_id, key_1, key_2, batch, created AS tombstone_created, prev.c AS live_created
FROM ordered
WHERE op = 'D' AND prev IS NOT NULL AND created IS DISTINCT FROM prev.c
