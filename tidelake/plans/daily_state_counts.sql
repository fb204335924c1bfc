-- Current payments and exact amount per client, day and cleaned state.
WITH d AS (SELECT DISTINCT ON (_kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type) *
           FROM refined_feed WHERE _raw_change_type IN ('insert', 'update_postimage', 'delete')),
     r AS (SELECT *, row_number() OVER (PARTITION BY _kafka_topic, _kafka_partition, _kafka_offset
                 ORDER BY _raw_commit_version DESC,
                          CASE _raw_change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 ELSE 1 END DESC) AS rn
           FROM d),
     cur AS (SELECT * FROM r WHERE rn = 1 AND _raw_change_type <> 'delete')
SELECT clientId, transaction_date, upper(regexp_replace(transaction_state, '^\s+|\s+$', '', 'g')) AS state,
       count(*) AS payments, coalesce(sum(transaction_homeAmount::DECIMAL(20,2)), 0)::DOUBLE AS amount
FROM cur GROUP BY ALL
