-- Changes from the first commit at or after 2025-03-20 00:00 UTC on.
SELECT * FROM transaction_feed
WHERE _commit_version >= (SELECT min(_commit_version) FROM transaction_feed
                          WHERE _commit_timestamp >= TIMESTAMPTZ '2025-03-20 00:00:00+00')
