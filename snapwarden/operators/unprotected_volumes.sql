-- Attached volumes of opted-in servers without a completed backup in 48 h.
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
l AS (SELECT volume_id, max(created_at) AS last_completed_at FROM backups
      WHERE backup_completed = 1 AND volume_id IS NOT NULL GROUP BY volume_id)
SELECT c.instance_id, c.volume_id, c.project_id, l.last_completed_at
FROM (SELECT DISTINCT instance_id, volume_id, project_id FROM cand) c LEFT JOIN l ON l.volume_id = c.volume_id
WHERE l.last_completed_at IS NULL OR l.last_completed_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 48 HOUR
