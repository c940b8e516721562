-- One row per server and attachment entry, with its 0-based position.
WITH att AS (
  SELECT instance_id, project_id, CAST(i - 1 AS INTEGER) AS att_index,
         attached_volumes[i].id AS volume_id, attached_volumes[i]."name" AS volume_name
  FROM (SELECT *, unnest(generate_series(1, len(attached_volumes))) AS i FROM servers)
)
SELECT instance_id, project_id, att_index, volume_id, volume_name FROM att
