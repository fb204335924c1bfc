-- Every event log row, repeats kept.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM event_log
