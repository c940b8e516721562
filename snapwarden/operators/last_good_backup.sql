-- Per volume, the latest completed backup and its age.
SELECT volume_id, id, backup_id, incremental, created_at,
  CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS age_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY created_at DESC, id DESC) AS rn
      FROM backups WHERE backup_completed = 1 AND volume_id IS NOT NULL)
WHERE rn = 1
