-- Completed incrementals with no completed full before them.
WITH ch AS (
  SELECT *, CAST(sum(CASE WHEN coalesce(incremental, false) THEN 0 ELSE 1 END)
              OVER (PARTITION BY volume_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS chain
  FROM backups WHERE backup_completed = 1
)
SELECT id, volume_id, created_at FROM ch WHERE incremental AND chain = 0
