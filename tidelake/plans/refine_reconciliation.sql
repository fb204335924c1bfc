-- Per raw commit version: distinct raw changes, refined copies, and the ones missing on either side.
WITH raw AS (SELECT DISTINCT topic, "partition", "offset", _commit_version, _change_type FROM transaction_feed),
     ref AS (SELECT DISTINCT _kafka_topic, _kafka_partition, _kafka_offset, _raw_commit_version, _raw_change_type
             FROM refined_feed),
     j AS (SELECT coalesce(raw._commit_version, ref._raw_commit_version) AS v,
                  raw.topic IS NOT NULL AS in_raw, ref._kafka_topic IS NOT NULL AS in_ref
           FROM raw FULL OUTER JOIN ref
             ON raw.topic = ref._kafka_topic AND raw."partition" = ref._kafka_partition
            AND raw."offset" = ref._kafka_offset AND raw._commit_version = ref._raw_commit_version
            AND raw._change_type = ref._raw_change_type)
SELECT v AS raw_commit_version, sum(in_raw::BIGINT) AS raw_changes, sum(in_ref::BIGINT) AS refined_changes,
       sum((in_raw AND NOT in_ref)::BIGINT) AS missing_in_refined,
       sum((in_ref AND NOT in_raw)::BIGINT) AS unexpected_in_refined
FROM j GROUP BY v
