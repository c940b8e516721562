-- Catalog rows for the guard calls' backup ids.
SELECT backup_id, id, volume_id, instance_id, backup_completed, created_at FROM backups
WHERE backup_id IN (SELECT backup_id FROM api_log WHERE kind = 'guard' AND backup_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY backup_id ORDER BY id) = 1
