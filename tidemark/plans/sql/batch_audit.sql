SELECT batch,
       count(*) AS rows,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (WHERE op = 'I') AS inserts,
       count(DISTINCT change_id) FILTER (WHERE op = 'U') AS updates,
       count(DISTINCT change_id) FILTER (WHERE op = 'D') AS deletes,
       count(DISTINCT change_id) FILTER (WHERE op IS NULL) AS null_ops,
       count(DISTINCT change_id) FILTER (WHERE op NOT IN ('I', 'U', 'D')) AS other_ops,
       count(DISTINCT change_id) FILTER (
         WHERE CAST(timezone('UTC', seq) AS DATE) < CAST(batch AS DATE) - INTERVAL 1 DAY) AS late,
       count(DISTINCT (key_1, key_2)) AS keys
FROM change_feed GROUP BY batch
