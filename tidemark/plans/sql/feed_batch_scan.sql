SELECT * FROM change_feed WHERE batch = '2024-02-29'
