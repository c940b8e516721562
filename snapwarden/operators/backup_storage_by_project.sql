-- Listed backups per project and day, with gigabytes managed by the catalog and not.
WITH listing AS (
  SELECT backup_id, max(volume_id) AS volume_id, max(size_gb) AS size_gb, max(created_at) AS created_at
  FROM remote_backups WHERE backup_id IS NOT NULL GROUP BY backup_id
),
owners AS (SELECT volume_id, min(project_id) AS project_id FROM volumes WHERE volume_id IS NOT NULL GROUP BY volume_id),
f AS (
  SELECT o.project_id, CAST(l.created_at AS DATE) AS backup_day, CAST(coalesce(l.size_gb, 0) AS BIGINT) AS gb,
         l.backup_id IN (SELECT backup_id FROM backups WHERE backup_id IS NOT NULL) AS managed
  FROM listing l LEFT JOIN owners o ON o.volume_id = l.volume_id
)
SELECT project_id, backup_day, count(*) AS backup_count, sum(gb) AS total_gb,
  sum(CASE WHEN managed THEN gb ELSE 0 END) AS managed_gb,
  sum(CASE WHEN NOT managed THEN gb ELSE 0 END) AS unmanaged_gb
FROM f GROUP BY project_id, backup_day
