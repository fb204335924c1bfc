-- Changes from commit version 0 on.
SELECT * FROM transaction_feed WHERE _commit_version >= 0
