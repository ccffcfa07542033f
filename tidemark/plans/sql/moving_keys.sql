SELECT key_1, key_2, count(DISTINCT created) AS partitions,
       min(created) AS min_created, max(created) AS max_created
FROM change_feed
WHERE op IS NOT NULL AND op <> 'D' AND created IS NOT NULL AND created <> ''
GROUP BY key_1, key_2
HAVING count(DISTINCT created) >= 2
