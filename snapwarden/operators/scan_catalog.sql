-- What the service's three tables hold.
SELECT 'backups' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
  min(created_at) AS min_created_at, max(created_at) AS max_created_at,
  count(*) FILTER (WHERE backup_id IS NULL OR backup_id IN ('NULL', '')) AS null_backup_ids
FROM backups
UNION ALL
SELECT 'tasks', count(*), count(DISTINCT id), min(created_at), max(created_at),
  count(*) FILTER (WHERE backup_id IS NULL OR backup_id IN ('NULL', '')) FROM tasks
UNION ALL
SELECT 'report_log', count(*), count(DISTINCT id), min(created_at), max(created_at), CAST(NULL AS BIGINT) FROM report_log
