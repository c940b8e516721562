-- PLANNED and WIP tasks.
SELECT id, volume_id, backup_status FROM tasks WHERE backup_status IN (0, 1)
