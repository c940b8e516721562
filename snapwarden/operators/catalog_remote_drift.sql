-- Backup ids on which the catalog and the storage listing disagree.
WITH c AS (SELECT backup_id, arg_min(backup_completed, id) AS cc FROM backups WHERE backup_id IS NOT NULL GROUP BY backup_id),
r AS (SELECT backup_id, max(status) AS rst FROM remote_backups WHERE backup_id IS NOT NULL GROUP BY backup_id),
j AS (
  SELECT coalesce(c.backup_id, r.backup_id) AS backup_id, c.backup_id IS NOT NULL AS in_catalog,
         r.backup_id IS NOT NULL AS listed, c.cc, r.rst
  FROM c FULL OUTER JOIN r ON c.backup_id = r.backup_id
),
k AS (
  SELECT *, CASE WHEN NOT listed THEN 'missing_remote' WHEN NOT in_catalog THEN 'unmanaged'
                 WHEN (cc = 1 AND rst = 'error') OR (cc = 0 AND rst = 'available') THEN 'status_mismatch' END AS kind
  FROM j
)
SELECT backup_id, kind, cc AS catalog_completed, rst AS remote_status FROM k WHERE kind IS NOT NULL
