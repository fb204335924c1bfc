-- Per topic partition: distinct positions, offset range, gaps, tombstones, time range.
WITH positions AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value IS NULL AS tombstone
  FROM (SELECT * FROM event_log UNION ALL SELECT * FROM cdc_log))
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, sum(tombstone::BIGINT) AS null_values,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM positions GROUP BY topic, "partition"
