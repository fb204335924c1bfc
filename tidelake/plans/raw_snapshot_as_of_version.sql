-- Table rows as of the newest commit: signed row counts, each row repeated by its net count.
WITH counted AS (
  SELECT topic, "partition", "offset", "timestamp", timestampType, clientId, clientTransactionId,
         clientCustomerId, clientPaymentSourceId, data,
         sum(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1
                  WHEN _change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END)::BIGINT AS k
  FROM transaction_feed GROUP BY ALL)
SELECT topic, "partition", "offset", "timestamp", timestampType, clientId, clientTransactionId,
       clientCustomerId, clientPaymentSourceId, data
FROM (SELECT *, unnest(range(k)) AS copy_number FROM counted WHERE k > 0)
