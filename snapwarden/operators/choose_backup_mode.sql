-- Incremental iff one of the volume's last two catalog rows by id is a full.
WITH mode AS (
  SELECT volume_id, bool_or(NOT coalesce(incremental, false)) AS incremental FROM (
    SELECT volume_id, incremental, row_number() OVER (PARTITION BY volume_id ORDER BY id DESC) AS rn
    FROM backups WHERE volume_id IS NOT NULL) WHERE rn <= 2 GROUP BY volume_id
)
SELECT volume_id, incremental FROM mode
