-- Inserted payments that reached the log on a later UTC day than their payment day.
WITH d AS (SELECT DISTINCT ON (_kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type) *
           FROM refined_feed WHERE _raw_change_type = 'insert' AND transaction_time IS NOT NULL),
     a AS (SELECT transaction_date, (_kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
                  (epoch_us(_kafka_timestamp) - epoch_us(transaction_time)) / 1000000.0 AS lateness FROM d)
SELECT transaction_date, arrival_date, count(*) AS rows, floor(max(lateness))::BIGINT AS max_lateness_seconds
FROM a WHERE arrival_date > transaction_date GROUP BY ALL
