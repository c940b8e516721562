-- Decisions on deletion checks.
SELECT call_id, backup_id,
  CASE WHEN backup_id IS NULL THEN 'invalid'
       WHEN backup_id IN (SELECT backup_id FROM backups WHERE backup_id IS NOT NULL) THEN 'deny'
       ELSE 'allow' END AS decision
FROM (SELECT DISTINCT call_id, backup_id FROM api_log WHERE kind = 'guard')
