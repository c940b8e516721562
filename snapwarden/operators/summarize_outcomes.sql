-- Per project, its completed and failed task ids.
SELECT project_id, count(*) FILTER (WHERE backup_status = 2) AS completed_count,
  count(*) FILTER (WHERE backup_status = 3) AS failed_count,
  coalesce(list_sort(list(id) FILTER (WHERE backup_status = 2)), CAST([] AS BIGINT[])) AS completed_ids,
  coalesce(list_sort(list(id) FILTER (WHERE backup_status = 3)), CAST([] AS BIGINT[])) AS failed_ids
FROM tasks WHERE backup_status IN (2, 3) GROUP BY project_id
