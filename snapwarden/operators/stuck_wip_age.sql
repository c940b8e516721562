-- WIP tasks with their last feed event (deduplicated, status normalised) and its age at 2027-01-01.
WITH ev AS (
  SELECT event_id, task_id, lower(trim(status)) AS status, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts) AS rn FROM task_events) WHERE rn = 1
),
last AS (
  SELECT task_id, ts AS last_event_at, status AS last_status FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, event_id DESC) AS rn FROM ev) WHERE rn = 1
)
SELECT t.id, CASE WHEN t.backup_id = 'NULL' THEN NULL ELSE t.backup_id END AS backup_id, l.last_event_at, l.last_status,
  CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(l.last_event_at)) / 1000000.0) AS BIGINT) AS age_seconds
FROM tasks t LEFT JOIN last l ON l.task_id = t.id
WHERE t.backup_status = 1
