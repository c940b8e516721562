-- Per volume: days from its first completed backup to 2026-12-31 and how many had one.
WITH d AS (
  SELECT volume_id, CAST(created_at AS DATE) AS day FROM backups
  WHERE backup_completed = 1 AND volume_id IS NOT NULL AND CAST(created_at AS DATE) <= DATE '2026-12-31'
),
v AS (SELECT volume_id, min(day) AS first_day, count(DISTINCT day) AS covered_days FROM d GROUP BY volume_id)
SELECT volume_id, first_day, CAST(DATE '2026-12-31' - first_day + 1 AS BIGINT) AS span_days, covered_days,
  CAST(covered_days AS DOUBLE) / (DATE '2026-12-31' - first_day + 1) AS coverage
FROM v
