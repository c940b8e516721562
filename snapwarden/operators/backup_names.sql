-- The backup name each PLANNED task will request.
SELECT id, substring(coalesce(instance_name, 'None') || '_' || coalesce(volume_name, 'None') || '_1798761600', 1, 255) AS backup_name FROM tasks WHERE backup_status = 0
