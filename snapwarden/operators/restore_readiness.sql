-- Per opted-in server with attached volumes: can all of them be restored from intact backups.
WITH listing AS (
  SELECT backup_id, max(size_gb) AS size_gb FROM remote_backups
  WHERE backup_id IS NOT NULL AND status = 'available' GROUP BY backup_id
),
chained AS (
  SELECT b.id, b.volume_id, b.created_at, l.size_gb, l.backup_id IS NOT NULL AS intact,
         count(*) FILTER (WHERE NOT coalesce(b.incremental, false)) OVER (
           PARTITION BY b.volume_id ORDER BY b.created_at, b.id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM backups b LEFT JOIN listing l ON l.backup_id = b.backup_id
  WHERE b.backup_completed = 1 AND b.volume_id IS NOT NULL
),
restorable AS (
  SELECT * FROM chained c WHERE chain >= 1 AND intact AND NOT EXISTS (
    SELECT 1 FROM chained e WHERE e.volume_id = c.volume_id AND e.chain = c.chain
      AND NOT e.intact AND (e.created_at, e.id) < (c.created_at, c.id))
),
point AS (
  SELECT * FROM restorable
  QUALIFY row_number() OVER (PARTITION BY volume_id ORDER BY created_at DESC, id DESC) = 1
),
volume AS (
  SELECT p.volume_id, p.created_at, sum(coalesce(c.size_gb, 0)) AS gb
  FROM point p JOIN chained c ON c.volume_id = p.volume_id AND c.chain = p.chain
    AND (c.created_at, c.id) <= (p.created_at, p.id)
  GROUP BY p.volume_id, p.created_at
),
attached AS (
  SELECT DISTINCT instance_id, a.id AS volume_id
  FROM (SELECT instance_id, unnest(attached_volumes) AS a FROM servers
        WHERE lower(metadata['backup']) = 'true')
  WHERE a.id IS NOT NULL
)
SELECT a.instance_id, count(*) AS volume_count, count(v.volume_id) AS ready_count,
       count(*) = count(v.volume_id) AS ready, min(v.created_at) AS oldest_point,
       CAST(coalesce(sum(v.gb), 0) AS BIGINT) AS restore_gb
FROM attached a LEFT JOIN volume v ON v.volume_id = a.volume_id
GROUP BY a.instance_id
