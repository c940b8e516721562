-- Tasks left after the reports went out.
WITH rp AS (
  SELECT project_id, project_name FROM projects
  WHERE project_id IN (SELECT s.project_id FROM servers s WHERE lower(s.metadata['backup']) = 'true')
),
quotas AS (
  SELECT project_id, r AS resource,
    try_cast(json_extract_string(body, '$.quota_set.' || r || '.limit') AS BIGINT) AS quota_limit,
    try_cast(json_extract_string(body, '$.quota_set.' || r || '.in_use') AS BIGINT) AS in_use,
    try_cast(json_extract_string(body, '$.quota_set.' || r || '.reserved') AS BIGINT) AS reserved
  FROM quota_sets, (VALUES ('backups'), ('backup_gigabytes')) res(r)
  WHERE json_extract(body, '$.quota_set.' || r) IS NOT NULL
    AND json_type(json_extract(body, '$.quota_set.' || r)) = 'OBJECT'
),
usage AS (
  SELECT project_id, quota_limit, in_use, reserved, ratio,
    CASE WHEN ratio > 0.8 THEN 'RED' WHEN ratio > 0.5 THEN 'YELLOW' WHEN ratio IS NOT NULL THEN 'GREEN' END AS band
  FROM (SELECT *, CASE WHEN quota_limit <> 0 THEN CAST(in_use + reserved AS DOUBLE) / quota_limit END AS ratio
        FROM quotas WHERE resource = 'backup_gigabytes')
),
cnt AS (
  SELECT project_id, count(*) FILTER (WHERE backup_status = 2) AS completed_count,
         count(*) FILTER (WHERE backup_status = 3) AS failed_count
  FROM tasks WHERE backup_status IN (2, 3) GROUP BY project_id
),
reports AS (
  SELECT rp.project_id, rp.project_name, cnt.completed_count, cnt.failed_count,
         usage.ratio AS quota_ratio, usage.band AS quota_band, 'log_only' AS route,
         CAST(NULL AS VARCHAR) AS recipients, 'Backup result: ' || rp.project_id AS subject
  FROM rp JOIN cnt ON cnt.project_id = rp.project_id LEFT JOIN usage ON usage.project_id = rp.project_id
  WHERE (SELECT count(*) = 0 FROM report_log WHERE created_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 43200 SECOND)
)
SELECT id, project_id, backup_status FROM tasks
WHERE NOT coalesce(backup_status IN (2, 3) AND project_id IN (SELECT project_id FROM reports), false)
