WITH l AS (SELECT account_id, max(batch) AS batch FROM group_feed WHERE account_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT g.group_id, g.account_id, g.batch FROM group_feed g JOIN l ON l.account_id = g.account_id AND l.batch = g.batch
