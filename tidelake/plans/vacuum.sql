-- Unused files under the table roots past a 168-hour retention counted back from now.
WITH latest AS (
  SELECT path, action, row_number() OVER (PARTITION BY path ORDER BY version DESC, action = 'remove' DESC) AS rn
  FROM file_log),
last_action AS (SELECT path, action FROM latest WHERE rn = 1),
removed AS (SELECT path, max(commit_time) AS removed_at FROM file_log WHERE action = 'remove' GROUP BY path),
listed AS (
  SELECT path, size_bytes, modified_at,
         CASE WHEN starts_with(path, '/lake/raw/transaction/') THEN 'raw.transaction'
              WHEN starts_with(path, '/lake/raw/cdc_client/') THEN 'raw.cdc_client'
              WHEN starts_with(path, '/lake/refined/transaction/') THEN 'refined.transaction' END AS table_name
  FROM file_listing
  WHERE NOT regexp_matches(path, '(^|/)[_.]'))
SELECT l.path, l.table_name, l.size_bytes,
       CASE WHEN a.action IS NULL THEN 'orphan' ELSE 'removed' END AS reason
FROM listed l LEFT JOIN last_action a ON a.path = l.path LEFT JOIN removed r ON r.path = l.path
WHERE l.table_name IS NOT NULL
  AND ((a.action IS NULL AND l.modified_at < now() - INTERVAL 168 HOUR)
    OR (a.action = 'remove' AND r.removed_at < now() - INTERVAL 168 HOUR))
