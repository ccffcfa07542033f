SELECT * FROM (
  SELECT DISTINCT group_id, account_id, created, batch,
    CASE WHEN account_id IS NULL THEN 'null_account'
         WHEN created IS NULL OR NOT regexp_full_match(created, '\d{4}-\d{2}-\d{2}')
              OR try_strptime(created, '%Y-%m-%d') IS NULL THEN 'bad_created' END AS reason
  FROM group_feed) t WHERE reason IS NOT NULL
