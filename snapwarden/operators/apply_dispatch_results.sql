-- INIT tasks after their latest create response.
WITH t AS (SELECT *, CASE WHEN backup_id = 'NULL' THEN NULL ELSE backup_id END AS bid FROM tasks),
resp AS (
  SELECT task_id, backup_id AS rb, error AS re, called_at AS rat FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY called_at DESC, call_id DESC) AS rn
    FROM api_log WHERE kind = 'create' AND task_id IS NOT NULL) WHERE rn = 1
),
o AS (
  SELECT t.*, resp.task_id IS NOT NULL AS responded, rb, re,
    CASE WHEN resp.task_id IS NULL THEN 'waiting'
         WHEN re IS NULL AND rb IS NOT NULL AND rb <> '' THEN 'accepted'
         WHEN contains(re, 'No backups available to do an incremental backup') THEN 'retry_full'
         ELSE 'failed' END AS outcome
  FROM t LEFT JOIN resp ON resp.task_id = t.id WHERE t.backup_status = 4
)
SELECT id, outcome,
  CASE outcome WHEN 'accepted' THEN 1 WHEN 'retry_full' THEN 0 WHEN 'failed' THEN 3 ELSE backup_status END AS backup_status,
  CASE WHEN outcome = 'accepted' THEN rb ELSE bid END AS backup_id,
  CASE WHEN outcome = 'retry_full' THEN false ELSE incremental END AS incremental,
  CASE WHEN outcome = 'failed' THEN 'Backup (name: ' || substring(coalesce(instance_name, 'None') || '_' || coalesce(volume_name, 'None') || '_1798761600', 1, 255) || ') creation for the volume ' || coalesce(volume_id, 'None')
       || ' failled. ' || substring(coalesce(re, ''), 1, 64) ELSE reason END AS reason
FROM o
