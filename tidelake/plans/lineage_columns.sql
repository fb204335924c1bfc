-- Raw changes with refined-zone lineage names.
SELECT topic AS _kafka_topic, "partition" AS _kafka_partition, "offset" AS _kafka_offset,
       "timestamp" AS _kafka_timestamp, timestampType AS _kafka_timestampType,
       clientId, clientTransactionId, clientCustomerId, clientPaymentSourceId, data,
       _change_type AS _raw_change_type, _commit_version AS _raw_commit_version,
       _commit_timestamp AS _raw_commit_timestamp
FROM transaction_feed
