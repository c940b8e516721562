-- Tasks and catalog rows marked by whether their project is listed.
SELECT 'tasks' AS table_name, id, project_id, coalesce(project_id IN (SELECT project_id FROM projects), false) AS known FROM tasks
UNION ALL
SELECT 'backups', id, project_id, coalesce(project_id IN (SELECT project_id FROM projects), false) FROM backups
