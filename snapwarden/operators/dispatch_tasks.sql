-- PLANNED tasks turned into create requests or dropped.
WITH t AS (SELECT *, CASE WHEN backup_id = 'NULL' THEN NULL ELSE backup_id END AS bid FROM tasks),
dispatch AS (
  SELECT id, outcome, CASE WHEN outcome = 'requested' THEN 4 END AS backup_status,
         CASE WHEN outcome = 'requested' THEN substring(coalesce(instance_name, 'None') || '_' || coalesce(volume_name, 'None') || '_1798761600', 1, 255) END AS backup_name, volume_id, incremental, project_id
  FROM (SELECT *, CASE WHEN bid IS NOT NULL THEN 'dropped'
                       WHEN project_id IS NULL OR NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id) THEN 'dropped'
                       ELSE 'requested' END AS outcome
        FROM t WHERE backup_status = 0)
)
SELECT id, outcome, backup_status, backup_name, volume_id, incremental FROM dispatch
