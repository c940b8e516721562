-- Failed tasks per project and cause.
SELECT project_id,
  CASE WHEN contains(reason, 'is not triger new backup task') THEN 'volume_status'
       WHEN contains(reason, 'creation for the volume') AND contains(reason, 'failled.') THEN 'create_error'
       WHEN contains(reason, 'was prefailed.') THEN 'prefailed'
       WHEN starts_with(reason, 'The status of backup for the volume') THEN 'backup_error'
       WHEN contains(reason, 'Need delete manually') THEN 'cancel_failed'
       WHEN contains(reason, 'because of timeout.') THEN 'timeout'
       ELSE 'unknown' END AS reason_code,
  count(*) AS task_count
FROM tasks WHERE backup_status = 3 GROUP BY ALL
