-- WIP tasks cancelled at the cycle timeout.
WITH t AS (SELECT *, CASE WHEN backup_id = 'NULL' THEN NULL ELSE backup_id END AS bid FROM tasks),
rs AS (SELECT backup_id, max(status) AS st FROM remote_backups GROUP BY backup_id),
derr AS (
  SELECT backup_id, error AS de FROM (
    SELECT *, row_number() OVER (PARTITION BY backup_id ORDER BY called_at DESC, call_id DESC) AS rn
    FROM api_log WHERE kind = 'delete' AND error IS NOT NULL AND backup_id IS NOT NULL) WHERE rn = 1
),
cj AS (
  SELECT t.*, rs.backup_id IS NOT NULL AS listed, derr.de,
         t.project_id IS NOT NULL AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id) AS known
  FROM t LEFT JOIN rs ON rs.backup_id = t.backup_id LEFT JOIN derr ON derr.backup_id = t.backup_id
  WHERE t.backup_status = 1
    AND TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 5 MINUTE >= TIMESTAMP '2026-12-31 23:55:00'
),
co AS (
  SELECT *, CASE WHEN NOT known OR NOT listed THEN 'dropped' WHEN de IS NOT NULL THEN 'cancel_failed' ELSE 'timed_out' END AS outcome
  FROM cj
),
cancel AS (
  SELECT id, outcome, CASE WHEN outcome <> 'dropped' THEN 3 END AS backup_status,
    CASE outcome WHEN 'cancel_failed' THEN 'Backup ' || coalesce(bid, 'None') || ' deletion failed. Need delete manually: ' || substring(de, 1, 64)
                 WHEN 'timed_out' THEN 'Cancel backup ' || coalesce(bid, 'None') || ' because of timeout.' END AS reason,
    outcome = 'timed_out' AS delete_request,
    CASE WHEN outcome = 'timed_out' THEN 0 END AS catalog_completed,
    bid, project_id, volume_id, instance_id
  FROM co
)
SELECT id, outcome, backup_status, reason, delete_request, catalog_completed FROM cancel
