-- Raw changes whose clientId is null, empty or white space.
SELECT topic, "partition", "offset", _commit_version, _change_type, clientId
FROM transaction_feed WHERE clientId IS NULL OR regexp_matches(clientId, '^\s*$')
