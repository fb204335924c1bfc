-- The whole event topic: earliest to latest.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM event_log WHERE topic = 'Transaction'
