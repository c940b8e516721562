-- Volumes with more than one attachment entry.
WITH att AS (
  SELECT instance_id, project_id, CAST(i - 1 AS INTEGER) AS att_index,
         attached_volumes[i].id AS volume_id, attached_volumes[i]."name" AS volume_name
  FROM (SELECT *, unnest(generate_series(1, len(attached_volumes))) AS i FROM servers)
)
SELECT volume_id, count(*) AS entry_count, count(DISTINCT instance_id) AS server_count,
       list_sort(list(DISTINCT instance_id)) AS instance_ids
FROM att WHERE volume_id IS NOT NULL GROUP BY volume_id HAVING count(*) > 1
