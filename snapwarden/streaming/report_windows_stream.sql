-- Settled tasks per project and UTC day of settlement.
WITH ev AS (
  SELECT event_id, task_id, backup_id, project_id, lower(trim(status)) AS status, ts, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts) AS rn FROM task_events) WHERE rn = 1
),
firsts AS (
  SELECT task_id, ts AS start, project_id FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts, event_id) AS rn FROM ev) WHERE rn = 1
),
deciding AS (
  SELECT task_id, ts AS dts, status AS dst FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts, event_id) AS rn
    FROM ev WHERE status NOT IN ('planned', 'init', 'creating')) WHERE rn = 1
),
outc AS (
  SELECT f.task_id, f.project_id, f.start, d.dts, d.dst,
    CASE WHEN d.dts IS NOT NULL AND d.dts <= f.start + INTERVAL 5 MINUTE
           THEN CASE WHEN d.dst = 'error' THEN 'failed' ELSE 'completed' END
         WHEN f.start + INTERVAL 5 MINUTE <= TIMESTAMP '2027-01-01 00:00:00' THEN 'timed_out'
         ELSE 'waiting' END AS outcome
  FROM firsts f LEFT JOIN deciding d ON d.task_id = f.task_id
),
settled AS (
  SELECT *, CASE WHEN outcome IN ('completed', 'failed') THEN dts
                 WHEN outcome = 'timed_out' THEN start + INTERVAL 5 MINUTE END AS settled_at
  FROM outc
)
SELECT project_id, date_trunc('day', settled_at) AS window_start, date_trunc('day', settled_at) + INTERVAL 1 DAY AS window_end,
  count(*) FILTER (WHERE outcome = 'completed') AS completed_count,
  count(*) FILTER (WHERE outcome = 'failed') AS failed_count,
  count(*) FILTER (WHERE outcome = 'timed_out') AS timed_out_count
FROM settled WHERE outcome IN ('completed', 'failed', 'timed_out')
GROUP BY project_id, date_trunc('day', settled_at)
