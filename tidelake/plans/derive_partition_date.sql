-- Payment time (ISO-8601 text honouring its offset) and its UTC day per raw change.
WITH t AS (
  SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                  AND regexp_matches(json_extract_string(data, '$.transaction.time'),
                      '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
             THEN try_cast(CASE WHEN regexp_matches(json_extract_string(data, '$.transaction.time'), '(Z|[+-]\d{2}(:?\d{2})?)$')
                                THEN json_extract_string(data, '$.transaction.time')
                                ELSE json_extract_string(data, '$.transaction.time') || 'Z' END AS TIMESTAMPTZ) END AS tt
  FROM transaction_feed)
SELECT topic, "partition", "offset", _change_type, _commit_version, tt AS transaction_time,
       (tt AT TIME ZONE 'UTC')::DATE AS transaction_date
FROM t
