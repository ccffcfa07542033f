SELECT batch, CAST(date_trunc('month', registered) AS DATE) AS month, count(*) AS rows FROM issued_slips GROUP BY 1, 2
