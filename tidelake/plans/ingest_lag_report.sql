-- Per event log partition: positions, newest offsets and times in the log and landed in raw.
WITH pos AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM event_log),
     landed AS (SELECT DISTINCT topic, "partition", "offset" FROM transaction_feed WHERE _change_type = 'insert'),
     m AS (SELECT pos.*, landed.topic IS NOT NULL AS is_landed FROM pos LEFT JOIN landed
             ON pos.topic = landed.topic AND pos."partition" = landed."partition" AND pos."offset" = landed."offset")
SELECT topic, "partition", count(*) AS log_positions, max("offset") AS log_max_offset,
       max(CASE WHEN is_landed THEN "offset" END) AS landed_max_offset,
       sum((NOT is_landed)::BIGINT) AS not_landed, max("timestamp") AS last_log_time,
       max(CASE WHEN is_landed THEN "timestamp" END) AS last_landed_time
FROM m GROUP BY topic, "partition"
