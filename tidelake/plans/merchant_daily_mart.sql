-- Weighted payments and exact merchant-currency amount per merchant, day and currency.
WITH d AS (SELECT DISTINCT ON (_kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type) *
           FROM refined_feed),
     w AS (SELECT paymentStore_Merchant_id, transaction_date, transaction_merchantCurrency,
                  CASE WHEN _raw_change_type IN ('insert', 'update_postimage') THEN 1
                       WHEN _raw_change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END AS w,
                  transaction_merchantAmount::DECIMAL(20,2) AS a FROM d)
SELECT paymentStore_Merchant_id, transaction_date, transaction_merchantCurrency, sum(w)::BIGINT AS payments,
       coalesce(sum(w * a), 0)::DOUBLE AS amount
FROM w GROUP BY ALL HAVING sum(w) <> 0
