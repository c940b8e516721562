-- WIP tasks settled against the storage listing.
WITH t AS (SELECT *, CASE WHEN backup_id = 'NULL' THEN NULL ELSE backup_id END AS bid FROM tasks),
rs AS (SELECT backup_id, max(status) AS st FROM remote_backups GROUP BY backup_id),
derr AS (
  SELECT backup_id, error AS de FROM (
    SELECT *, row_number() OVER (PARTITION BY backup_id ORDER BY called_at DESC, call_id DESC) AS rn
    FROM api_log WHERE kind = 'delete' AND error IS NOT NULL AND backup_id IS NOT NULL) WHERE rn = 1
),
rj AS (
  SELECT t.*, rs.backup_id IS NOT NULL AS listed, rs.st, derr.de,
         t.project_id IS NOT NULL AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id) AS known
  FROM t LEFT JOIN rs ON rs.backup_id = t.bid LEFT JOIN derr ON derr.backup_id = t.bid
  WHERE t.backup_status = 1
),
ro AS (
  SELECT *, CASE WHEN bid IS NULL THEN 'prefailed' WHEN NOT known OR NOT listed THEN 'dropped'
                 WHEN st = 'error' THEN 'failed' WHEN st = 'creating' THEN 'waiting' ELSE 'completed' END AS outcome
  FROM rj
),
recon AS (
  SELECT id, outcome,
    CASE outcome WHEN 'prefailed' THEN 3 WHEN 'failed' THEN 3 WHEN 'waiting' THEN 1 WHEN 'completed' THEN 2 END AS backup_status,
    CASE outcome WHEN 'prefailed' THEN 'The backup creation for the volume ' || coalesce(volume_id, 'None') || ' was prefailed.'
                 WHEN 'failed' THEN 'The status of backup for the volume ' || coalesce(volume_id, 'None') || ' is error.' END AS reason,
    st AS remote_status, outcome = 'failed' AS delete_request,
    CASE WHEN outcome = 'completed' THEN 1 WHEN outcome = 'failed' AND de IS NULL THEN 0 END AS catalog_completed,
    bid, project_id, volume_id, instance_id, incremental
  FROM ro
)
SELECT id, outcome, backup_status, reason, remote_status, delete_request, catalog_completed FROM recon
