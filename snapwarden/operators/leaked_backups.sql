-- Listed backups that no sweep deletes: their project is unknown, or the catalog forgot them.
WITH listed AS (SELECT DISTINCT backup_id, volume_id, status, size_gb FROM remote_backups),
judged AS (
  SELECT l.*, CASE
    WHEN EXISTS (FROM backups b WHERE b.backup_id = l.backup_id) THEN
      CASE WHEN NOT EXISTS (FROM backups b JOIN projects p USING (project_id)
                            WHERE b.backup_id = l.backup_id) THEN 'unknown_project' END
    WHEN (EXISTS (FROM tasks t WHERE t.backup_id = l.backup_id)
          OR EXISTS (FROM api_log a WHERE a.backup_id = l.backup_id AND a.kind = 'create'
                     AND a.error IS NULL))
      AND NOT EXISTS (FROM tasks t WHERE t.backup_id = l.backup_id
                      AND t.backup_status IN (0, 1, 4)) THEN 'forgotten' END AS cause
  FROM listed l)
SELECT backup_id, cause, v.project_id, j.status, j.size_gb
FROM judged j LEFT JOIN volumes v USING (volume_id) WHERE cause IS NOT NULL
