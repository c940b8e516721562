-- Catalog rows failing a check, with their problems.
WITH rep AS (
  SELECT backup_id FROM backups WHERE backup_id IS NOT NULL AND backup_id <> '' GROUP BY backup_id HAVING count(*) > 1
),
p AS (
  SELECT id, backup_id, list_sort(list_filter([
    CASE WHEN backup_id IS NULL OR backup_id = '' THEN 'null_backup_id' END,
    CASE WHEN backup_id IN (SELECT backup_id FROM rep) THEN 'repeated_backup_id' END,
    CASE WHEN volume_id IS NULL OR volume_id = '' THEN 'null_volume' END,
    CASE WHEN instance_id IS NULL OR instance_id = '' THEN 'null_instance' END,
    CASE WHEN project_id IS NULL OR project_id = '' THEN 'null_project' END,
    CASE WHEN backup_completed IS NULL OR backup_completed NOT IN (0, 1) THEN 'bad_completed' END,
    CASE WHEN created_at > TIMESTAMP '2027-01-01 00:00:00' THEN 'future' END,
    CASE WHEN updated_at < created_at THEN 'updated_before_created' END], lambda x: x IS NOT NULL)) AS problems
  FROM backups
)
SELECT id, backup_id, problems FROM p WHERE len(problems) > 0
