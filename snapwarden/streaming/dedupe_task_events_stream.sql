-- One row per event id, the earliest delivery, status normalised.
SELECT event_id, task_id, backup_id, project_id, lower(trim(status)) AS status, ts, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts) AS rn FROM task_events) WHERE rn = 1
