SELECT change_id, key_1 AS id_1, key_2 AS id_2, status, NULLIF(created, '') AS created,
       batch AS source_batch
FROM change_feed WHERE op IS NOT NULL AND op <> 'D'
