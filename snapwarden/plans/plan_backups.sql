-- New tasks of a backup cycle at 2027-01-01.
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
),
mode AS (
  SELECT volume_id, bool_or(NOT coalesce(incremental, false)) AS incremental FROM (
    SELECT volume_id, incremental, row_number() OVER (PARTITION BY volume_id ORDER BY id DESC) AS rn
    FROM backups WHERE volume_id IS NOT NULL) WHERE rn <= 2 GROUP BY volume_id
),
plan AS (
  SELECT c.project_id, c.instance_id, c.volume_id, c.att_index,
    CASE WHEN c.volume_status IN ('available', 'in-use') THEN 0 ELSE 3 END AS backup_status,
    coalesce(m.incremental, false) AS incremental,
    CASE WHEN c.volume_name IS NOT NULL AND c.volume_name <> '' THEN substring(c.volume_name, 1, 100) ELSE c.volume_id END AS volume_name,
    substring(c.instance_name, 1, 100) AS instance_name,
    CASE WHEN c.volume_status IN ('available', 'in-use') THEN NULL
         ELSE 'Volume ' || c.volume_id || ' is not triger new backup task because it is in ' || c.volume_status || ' status' END AS reason
  FROM cand c LEFT JOIN mode m ON m.volume_id = c.volume_id
  WHERE NOT EXISTS (SELECT 1 FROM backups b WHERE b.volume_id = c.volume_id
                    AND b.created_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1800 SECOND)
    AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.volume_id = c.volume_id AND t.backup_status IN (0, 1))
)
SELECT project_id, instance_id, volume_id, backup_status, incremental, volume_name, instance_name, reason FROM plan
