-- The table at its newest version, as inserts stamped with that version and its commit time.
WITH newest AS (SELECT max(_commit_version) AS v FROM transaction_feed),
     newest_time AS (SELECT max(_commit_timestamp) AS t FROM transaction_feed WHERE _commit_version = (SELECT v FROM newest)),
     counted AS (
  SELECT topic, "partition", "offset", "timestamp", timestampType, clientId, clientTransactionId,
         clientCustomerId, clientPaymentSourceId, data,
         sum(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1
                  WHEN _change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END)::BIGINT AS k
  FROM transaction_feed GROUP BY ALL)
SELECT topic, "partition", "offset", "timestamp", timestampType, clientId, clientTransactionId,
       clientCustomerId, clientPaymentSourceId, data, 'insert' AS _change_type,
       (SELECT v FROM newest) AS _commit_version, (SELECT t FROM newest_time) AS _commit_timestamp
FROM (SELECT *, unnest(range(k)) AS copy_number FROM counted WHERE k > 0)
