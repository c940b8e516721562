-- Report line fields (all but the rendered HTML) per finished task of a reported project.
WITH rp AS (
  SELECT project_id, project_name FROM projects
  WHERE project_id IN (SELECT s.project_id FROM servers s WHERE lower(s.metadata['backup']) = 'true')
)
SELECT project_id, section, CAST(row_number() OVER (PARTITION BY project_id, section ORDER BY id) AS INTEGER) AS line_no,
  id, volume_id,
  CASE WHEN section = 'success' THEN CASE WHEN backup_id = 'NULL' THEN NULL ELSE backup_id END END AS backup_id,
  CASE WHEN section = 'success' THEN CASE WHEN incremental THEN 'Incremental' ELSE 'Full' END END AS mode,
  CASE WHEN section = 'failure' THEN reason END AS reason, created_at, updated_at
FROM (SELECT *, CASE WHEN backup_status = 2 THEN 'success' ELSE 'failure' END AS section FROM tasks
      WHERE backup_status IN (2, 3) AND project_id IN (SELECT project_id FROM rp))
