-- For each snapshot, the ids that the catalog names and the snapshot lacks.
WITH named AS (
  SELECT 'servers' AS snapshot, instance_id AS key, instance_id IN (SELECT instance_id FROM servers) AS present
  FROM backups WHERE instance_id <> ''
  UNION ALL
  SELECT 'remote_backups', backup_id, backup_id IN (SELECT backup_id FROM remote_backups)
  FROM backups WHERE backup_id <> '' AND backup_completed = 1),
counted AS (
  SELECT s.snapshot, count(DISTINCT key) AS named_ids, count(DISTINCT key) FILTER (WHERE NOT present) AS missing_ids,
    count(key) FILTER (WHERE NOT present) AS affected_rows
  FROM (VALUES ('servers'), ('remote_backups')) s(snapshot) LEFT JOIN named n ON n.snapshot = s.snapshot GROUP BY ALL)
SELECT *, CASE WHEN named_ids = 0 THEN 0.0::DOUBLE ELSE missing_ids / named_ids END AS missing_share,
  named_ids = 0 OR missing_ids / named_ids <= 0.1 AS complete
FROM counted
