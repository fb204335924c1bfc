-- Distinct paying customers per client per day over distinct raw inserts.
WITH d AS (SELECT DISTINCT ON (_kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type) *
           FROM refined_feed WHERE _raw_change_type = 'insert' AND clientCustomerId IS NOT NULL)
SELECT clientId, transaction_date, count(DISTINCT clientCustomerId) AS customers FROM d GROUP BY ALL
