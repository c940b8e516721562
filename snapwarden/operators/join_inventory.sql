-- Attachments of servers of listed projects, joined to listed volumes.
WITH att AS (
  SELECT instance_id, project_id, CAST(i - 1 AS INTEGER) AS att_index,
         attached_volumes[i].id AS volume_id, attached_volumes[i]."name" AS volume_name
  FROM (SELECT *, unnest(generate_series(1, len(attached_volumes))) AS i FROM servers)
)
SELECT a.project_id, p.project_name, a.instance_id, a.att_index, a.volume_id, v.status AS volume_status
FROM att a JOIN projects p ON p.project_id = a.project_id JOIN volumes v ON v.volume_id = a.volume_id
