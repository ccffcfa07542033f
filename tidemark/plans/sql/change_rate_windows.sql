SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', seq)) AS window_start, op,
       count(DISTINCT change_id) AS changes
FROM change_feed WHERE seq IS NOT NULL
GROUP BY 1, 2
