-- Per topic partition, the first offset at or after 2025-03-15 00:00 UTC.
SELECT topic, "partition", min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' THEN "offset" END) AS "offset"
FROM (SELECT * FROM event_log UNION ALL SELECT * FROM cdc_log)
GROUP BY topic, "partition"
