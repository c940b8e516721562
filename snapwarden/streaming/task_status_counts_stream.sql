-- Distinct status events and tasks per project and status.
WITH ev AS (
  SELECT event_id, task_id, project_id, lower(trim(status)) AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts) AS rn FROM task_events) WHERE rn = 1
)
SELECT project_id, status, count(*) AS event_count, count(DISTINCT task_id) AS task_count FROM ev GROUP BY project_id, status
