-- Row counts by change type per commit.
SELECT _commit_version, max(_commit_timestamp) AS commit_timestamp, count(*) AS rows,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_preimage') AS update_preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS update_postimages,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM transaction_feed GROUP BY _commit_version
