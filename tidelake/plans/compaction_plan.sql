-- Partitions with at least 8 live files under 128 MiB.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, path ORDER BY version DESC, action = 'remove' DESC) AS rn
  FROM file_log),
small AS (SELECT * FROM latest WHERE rn = 1 AND action = 'add' AND size_bytes < 134217728)
SELECT table_name, partition_values, count(*) AS small_files, sum(size_bytes)::BIGINT AS small_bytes,
       sum(num_records)::BIGINT AS small_records
FROM small GROUP BY table_name, partition_values HAVING count(*) >= 8
