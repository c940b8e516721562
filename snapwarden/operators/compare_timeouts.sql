-- Per candidate timeout: tasks that end in time, end later, are stuck, or still run.
WITH events AS (
  SELECT task_id, ts, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
  FROM task_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts) = 1
),
tasks_seen AS (
  SELECT min(ts) AS began,
         min(ts) FILTER (WHERE status NOT IN ('planned', 'init', 'creating')) AS ended
  FROM events GROUP BY task_id
),
candidates AS (SELECT unnest([300, 600, 900, 1200, 1800, 2700, 3600]) AS seconds)
SELECT CAST(seconds AS BIGINT) AS timeout_seconds,
       count(*) FILTER (WHERE ended <= began + to_seconds(seconds)) AS finished,
       count(*) FILTER (WHERE ended > began + to_seconds(seconds)) AS cut_short,
       count(*) FILTER (WHERE ended IS NULL
         AND began + to_seconds(seconds) <= TIMESTAMP '2027-01-01 00:00:00') AS stuck,
       count(*) FILTER (WHERE ended IS NULL
         AND began + to_seconds(seconds) > TIMESTAMP '2027-01-01 00:00:00') AS running
FROM tasks_seen, candidates GROUP BY seconds
