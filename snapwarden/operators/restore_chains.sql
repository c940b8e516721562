-- The chain members up to each volume's latest completed backup.
WITH ch AS (
  SELECT *, CAST(sum(CASE WHEN coalesce(incremental, false) THEN 0 ELSE 1 END)
              OVER (PARTITION BY volume_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS chain
  FROM backups WHERE backup_completed = 1
),
last_chain AS (SELECT volume_id, max(chain) AS mc FROM ch WHERE volume_id IS NOT NULL GROUP BY volume_id)
SELECT ch.volume_id, CAST(row_number() OVER (PARTITION BY ch.volume_id ORDER BY ch.created_at, ch.id) AS INTEGER) AS step,
       ch.id, ch.backup_id, ch.chain >= 1 AS complete
FROM ch JOIN last_chain l ON l.volume_id = ch.volume_id AND l.mc = ch.chain
