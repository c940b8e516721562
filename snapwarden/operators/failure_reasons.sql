-- Each failed task's cause and error detail.
WITH f AS (
  SELECT id, reason, strpos(reason, 'failled. ') AS p1, strpos(reason, 'manually: ') AS p2 FROM tasks WHERE backup_status = 3
)
SELECT id,
  CASE WHEN contains(reason, 'is not triger new backup task') THEN 'volume_status'
       WHEN contains(reason, 'creation for the volume') AND contains(reason, 'failled.') THEN 'create_error'
       WHEN contains(reason, 'was prefailed.') THEN 'prefailed'
       WHEN starts_with(reason, 'The status of backup for the volume') THEN 'backup_error'
       WHEN contains(reason, 'Need delete manually') THEN 'cancel_failed'
       WHEN contains(reason, 'because of timeout.') THEN 'timeout'
       ELSE 'unknown' END AS reason_code,
  CASE WHEN p1 > 0 AND (p2 = 0 OR p1 <= p2) THEN substring(reason, p1 + 9, 64)
       WHEN p2 > 0 THEN substring(reason, p2 + 10, 64) END AS detail
FROM f
