-- The client-day mart a stream keeps: weighted count and exact amount over distinct refined changes.
WITH d AS (SELECT DISTINCT ON (_kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type) *
           FROM refined_feed),
     w AS (SELECT clientId, transaction_date,
                  CASE WHEN _raw_change_type IN ('insert', 'update_postimage') THEN 1
                       WHEN _raw_change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END AS w,
                  transaction_homeAmount::DECIMAL(20,2) AS a FROM d)
SELECT clientId, transaction_date, sum(w)::BIGINT AS payments, coalesce(sum(w * a), 0)::DOUBLE AS amount
FROM w GROUP BY clientId, transaction_date HAVING sum(w) <> 0
