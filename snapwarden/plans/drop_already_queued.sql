-- Candidates without a PLANNED or WIP task.
WITH att AS (
  SELECT instance_id, project_id, CAST(i - 1 AS INTEGER) AS att_index,
         attached_volumes[i].id AS volume_id, attached_volumes[i]."name" AS volume_name
  FROM (SELECT *, unnest(generate_series(1, len(attached_volumes))) AS i FROM servers)
),
cand AS (
  SELECT a.*, p.project_name, s.instance_name, v.status AS volume_status
  FROM att a
  JOIN servers s ON s.instance_id = a.instance_id
  JOIN projects p ON p.project_id = a.project_id
  JOIN volumes v ON v.volume_id = a.volume_id
  WHERE lower(s.metadata['backup']) = 'true'
)
SELECT instance_id, att_index, volume_id FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.volume_id = c.volume_id AND t.backup_status IN (0, 1))
