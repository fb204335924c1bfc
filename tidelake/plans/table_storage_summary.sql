-- Live files (latest action an add) per table partition.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, path ORDER BY version DESC, action = 'remove' DESC) AS rn
  FROM file_log),
live AS (SELECT * FROM latest WHERE rn = 1 AND action = 'add')
SELECT table_name, partition_values, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       sum(num_records)::BIGINT AS records, sum(size_bytes) / count(*) AS avg_file_bytes
FROM live GROUP BY table_name, partition_values
