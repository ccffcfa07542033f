SELECT f.* FROM change_feed f
WHERE f.batch > coalesce(
  (SELECT max(checkpoint) FROM job_state WHERE job_name = 'slip_status_sync'), '')
