-- Groups of distinct positions whose topic, partition, key and value bytes are equal.
WITH positions AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM event_log WHERE value IS NOT NULL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM positions GROUP BY topic, "partition", key, value HAVING count(*) > 1
