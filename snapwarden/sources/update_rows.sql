-- Tasks with their latest create response applied.
WITH resp AS (
  SELECT task_id, backup_id AS rb, error AS re, called_at AS rat FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY called_at DESC, call_id DESC) AS rn
    FROM api_log WHERE kind = 'create' AND task_id IS NOT NULL) WHERE rn = 1
)
SELECT t.id, CASE WHEN resp.task_id IS NOT NULL THEN resp.rb ELSE t.backup_id END AS backup_id, t.backup_status,
       CASE WHEN resp.task_id IS NOT NULL THEN resp.rat ELSE t.updated_at END AS updated_at
FROM tasks t LEFT JOIN resp ON resp.task_id = t.id
