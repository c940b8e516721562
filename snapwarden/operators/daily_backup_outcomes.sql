-- Per project and day, catalog rows by outcome and mode.
SELECT project_id, CAST(created_at AS DATE) AS backup_day, count(*) AS row_count,
  count(*) FILTER (WHERE backup_completed = 1) AS completed_count,
  count(*) FILTER (WHERE backup_completed = 0) AS failed_count,
  count(*) FILTER (WHERE NOT coalesce(incremental, false)) AS full_count,
  count(*) FILTER (WHERE coalesce(incremental, false)) AS incremental_count
FROM backups GROUP BY project_id, CAST(created_at AS DATE)
