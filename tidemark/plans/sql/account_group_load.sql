WITH checked AS (
  SELECT DISTINCT group_id, account_id, created, batch,
    account_id IS NOT NULL AND created IS NOT NULL AND regexp_full_match(created, '\d{4}-\d{2}-\d{2}')
      AND try_strptime(created, '%Y-%m-%d') IS NOT NULL AS valid
  FROM group_feed
),
pairs AS (
  SELECT DISTINCT batch, account_id, created, min(batch) OVER (PARTITION BY account_id, created) AS first_batch
  FROM checked WHERE valid
),
counts AS (
  SELECT batch,
    (SELECT count(*) FROM checked c WHERE c.batch = b.batch AND NOT c.valid) AS quarantined,
    (SELECT count(*) FROM pairs p WHERE p.batch = b.batch AND p.first_batch = p.batch) AS added,
    (SELECT count(*) FROM pairs p WHERE p.batch = b.batch AND p.first_batch < p.batch) AS replaced
  FROM (SELECT DISTINCT batch FROM group_feed) b
)
SELECT batch, quarantined, added, replaced, CAST(sum(added) OVER (ORDER BY batch) AS BIGINT) AS target_rows FROM counts
