-- Task names for attachments of opted-in servers.
WITH att AS (
  SELECT instance_id, project_id, CAST(i - 1 AS INTEGER) AS att_index,
         attached_volumes[i].id AS volume_id, attached_volumes[i]."name" AS volume_name
  FROM (SELECT *, unnest(generate_series(1, len(attached_volumes))) AS i FROM servers)
)
SELECT a.instance_id, a.att_index, a.volume_id,
  CASE WHEN a.volume_name IS NOT NULL AND a.volume_name <> '' THEN substring(a.volume_name, 1, 100) ELSE a.volume_id END AS volume_name,
  substring(s.instance_name, 1, 100) AS instance_name
FROM att a JOIN servers s ON s.instance_id = a.instance_id WHERE lower(s.metadata['backup']) = 'true'
