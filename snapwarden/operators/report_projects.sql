-- Projects that get a report section.
WITH rp AS (
  SELECT project_id, project_name FROM projects
  WHERE project_id IN (SELECT s.project_id FROM servers s WHERE lower(s.metadata['backup']) = 'true')
)
SELECT project_id, project_name FROM rp
