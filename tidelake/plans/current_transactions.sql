-- Current state per log position: last insert/postimage/delete in raw commit order; deleted positions dropped.
WITH d AS (SELECT DISTINCT ON (_kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type) *
           FROM refined_feed WHERE _raw_change_type IN ('insert', 'update_postimage', 'delete')),
     r AS (SELECT *, row_number() OVER (PARTITION BY _kafka_topic, _kafka_partition, _kafka_offset
                 ORDER BY _raw_commit_version DESC,
                          CASE _raw_change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 ELSE 1 END DESC) AS rn
           FROM d)
SELECT _kafka_topic, _kafka_partition, _kafka_offset, clientId, clientTransactionId, transaction_date,
       transaction_state, transaction_homeAmount, transaction_homeCurrency, paymentStore_Merchant_id,
       _raw_commit_version AS last_raw_commit_version
FROM r WHERE rn = 1 AND _raw_change_type <> 'delete'
