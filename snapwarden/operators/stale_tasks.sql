-- Tasks stuck in the queue, by kind.
SELECT id, kind, backup_status FROM (
  SELECT id, backup_status,
    CASE WHEN backup_status = 4 AND coalesce(updated_at, created_at) <= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 MINUTE THEN 'stuck_init'
         WHEN backup_status = 0 AND backup_id IS NOT NULL AND backup_id <> 'NULL' THEN 'planned_with_backup'
         WHEN backup_status = 1 AND (backup_id IS NULL OR backup_id = 'NULL') THEN 'wip_without_backup' END AS kind
  FROM tasks)
WHERE kind IS NOT NULL
