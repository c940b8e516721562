-- Per volume, the longest gap between completed backups and gaps over 36 h.
WITH d AS (
  SELECT volume_id, created_at, lag(created_at) OVER (PARTITION BY volume_id ORDER BY created_at, id) AS prev
  FROM backups WHERE backup_completed = 1 AND volume_id IS NOT NULL
)
SELECT volume_id, count(*) AS backup_count,
  max(CAST(floor((epoch_us(created_at) - epoch_us(prev)) / 1000000.0) AS BIGINT)) AS max_gap_seconds,
  count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(prev) > 129600000000) AS long_gaps
FROM d GROUP BY volume_id HAVING count(*) >= 2
