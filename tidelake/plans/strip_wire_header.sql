-- Magic byte, signed big-endian schema id and body of each event message.
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic_byte,
       CASE WHEN octet_length(value) >= 5 THEN (('0x' || substr(hex(value), 3, 8))::BIGINT
            - CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END)::INTEGER END AS schema_id,
       CASE WHEN value IS NULL THEN NULL ELSE unhex(substr(hex(value), 11)) END AS body
FROM event_log
