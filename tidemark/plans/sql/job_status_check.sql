WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY checkpoint DESC NULLS LAST, stat DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY job_name) AS stored_rows
  FROM job_state
)
SELECT job_name, stat, checkpoint, coalesce(stat = 1, false) AS running, stored_rows FROM ranked WHERE rn = 1
