-- Backup-gigabyte quota ratio and band per project.
WITH quotas AS (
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
)
SELECT project_id, quota_limit, in_use, reserved, ratio, band FROM usage
