SELECT account_id, created, max(batch) AS source_batch FROM group_feed GROUP BY 1, 2
