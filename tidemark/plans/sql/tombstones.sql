SELECT change_id, key_1, key_2, status, NULLIF(created, '') AS created, batch AS source_batch
FROM change_feed WHERE op = 'D'
