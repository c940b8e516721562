-- Per attached volume of opted-in servers: PLANNED if available or in-use, else FAILED with the reason.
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
SELECT instance_id, att_index, volume_id, volume_status AS status,
  CASE WHEN volume_status IN ('available', 'in-use') THEN 0 ELSE 3 END AS backup_status,
  CASE WHEN volume_status IN ('available', 'in-use') THEN NULL
       ELSE 'Volume ' || volume_id || ' is not triger new backup task because it is in ' || volume_status || ' status' END AS reason
FROM cand
