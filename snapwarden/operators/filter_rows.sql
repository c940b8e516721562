-- Failed tasks since midday of the last day.
SELECT id, project_id, volume_id, backup_status, reason, created_at FROM tasks
WHERE backup_status = 3 AND created_at >= TIMESTAMP '2026-12-31 12:00:00'
