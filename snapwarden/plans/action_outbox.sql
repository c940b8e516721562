-- All create and delete requests of one cycle.
WITH pol_raw AS (
  SELECT instance_id, lower(metadata['retention']) AS lowered_value
  FROM servers WHERE map_contains(metadata, 'retention')
),
pol_g AS (
  SELECT instance_id, lowered_value,
    coalesce(regexp_matches(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$') AND lowered_value <> '', false) AS m,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 1) AS g1,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 2) AS g2,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 3) AS g3,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 4) AS g4,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 5) AS g5,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 6) AS g6,
    regexp_extract(lowered_value, '^(?:([0-9]+)y)?(?:([0-9]+)mon)?(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)min)?(?:([0-9]+)s)?$', 7) AS g7
  FROM pol_raw
),
pol_i AS (
  SELECT instance_id, lowered_value, m,
    CASE WHEN g1 = '' THEN 0 ELSE try_cast(g1 AS INTEGER) END AS i1,
    CASE WHEN g2 = '' THEN 0 ELSE try_cast(g2 AS INTEGER) END AS i2,
    CASE WHEN g3 = '' THEN 0 ELSE try_cast(g3 AS INTEGER) END AS i3,
    CASE WHEN g4 = '' THEN 0 ELSE try_cast(g4 AS INTEGER) END AS i4,
    CASE WHEN g5 = '' THEN 0 ELSE try_cast(g5 AS INTEGER) END AS i5,
    CASE WHEN g6 = '' THEN 0 ELSE try_cast(g6 AS INTEGER) END AS i6,
    CASE WHEN g7 = '' THEN 0 ELSE try_cast(g7 AS INTEGER) END AS i7
  FROM pol_g
),
pol AS (
  SELECT instance_id, lowered_value, coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) AS valid,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i1 END AS n_years,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i2 END AS n_months,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i3 END AS n_weeks,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i4 END AS n_days,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i5 END AS n_hours,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i6 END AS n_minutes,
    CASE WHEN coalesce(m AND i1 IS NOT NULL AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL AND i5 IS NOT NULL AND i6 IS NOT NULL AND i7 IS NOT NULL, false) THEN i7 END AS n_seconds
  FROM pol_i
),
cut AS (
  SELECT instance_id, CASE WHEN (CASE WHEN (CAST(n_years AS BIGINT) * 12 + n_months) > 120000 OR ((((CAST(n_weeks AS BIGINT) * 7 + n_days) * 24 + n_hours) * 60 + n_minutes) * 60 + n_seconds) > 316224000000 THEN NULL ELSE TIMESTAMP '2027-01-01 00:00:00' - to_months(CAST((CAST(n_years AS BIGINT) * 12 + n_months) AS INTEGER)) - to_seconds(((((CAST(n_weeks AS BIGINT) * 7 + n_days) * 24 + n_hours) * 60 + n_minutes) * 60 + n_seconds)) END) < TIMESTAMP '0001-01-01 00:00:00' THEN NULL ELSE (CASE WHEN (CAST(n_years AS BIGINT) * 12 + n_months) > 120000 OR ((((CAST(n_weeks AS BIGINT) * 7 + n_days) * 24 + n_hours) * 60 + n_minutes) * 60 + n_seconds) > 316224000000 THEN NULL ELSE TIMESTAMP '2027-01-01 00:00:00' - to_months(CAST((CAST(n_years AS BIGINT) * 12 + n_months) AS INTEGER)) - to_seconds(((((CAST(n_weeks AS BIGINT) * 7 + n_days) * 24 + n_hours) * 60 + n_minutes) * 60 + n_seconds)) END) END AS cutoff FROM pol WHERE valid
),
bk AS (
  SELECT b.*, CASE WHEN c.instance_id IS NOT NULL THEN c.cutoff ELSE TIMESTAMP '2026-12-15 00:00:00' END AS cutoff,
         CASE WHEN c.instance_id IS NOT NULL THEN 'override' ELSE 'default' END AS source
  FROM backups b LEFT JOIN cut c ON c.instance_id = b.instance_id
),
expired AS (SELECT * FROM bk WHERE created_at < cutoff),
sweep AS (
  SELECT e.*,
    CAST(row_number() OVER (PARTITION BY instance_id ORDER BY created_at DESC, id) AS INTEGER) AS delete_rank,
    CASE WHEN e.project_id IS NULL OR NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = e.project_id) THEN 'skip'
         WHEN e.backup_id IS NULL OR NOT EXISTS (SELECT 1 FROM remote_backups r WHERE r.backup_id = e.backup_id) THEN 'drop_row'
         ELSE 'delete' END AS action
  FROM expired e
),
t AS (SELECT *, CASE WHEN backup_id = 'NULL' THEN NULL ELSE backup_id END AS bid FROM tasks),
dispatch AS (
  SELECT id, outcome, CASE WHEN outcome = 'requested' THEN 4 END AS backup_status,
         CASE WHEN outcome = 'requested' THEN substring(coalesce(instance_name, 'None') || '_' || coalesce(volume_name, 'None') || '_1798761600', 1, 255) END AS backup_name, volume_id, incremental, project_id
  FROM (SELECT *, CASE WHEN bid IS NOT NULL THEN 'dropped'
                       WHEN project_id IS NULL OR NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id) THEN 'dropped'
                       ELSE 'requested' END AS outcome
        FROM t WHERE backup_status = 0)
),
rs AS (SELECT backup_id, max(status) AS st FROM remote_backups GROUP BY backup_id),
derr AS (
  SELECT backup_id, error AS de FROM (
    SELECT *, row_number() OVER (PARTITION BY backup_id ORDER BY called_at DESC, call_id DESC) AS rn
    FROM api_log WHERE kind = 'delete' AND error IS NOT NULL AND backup_id IS NOT NULL) WHERE rn = 1
),
rj AS (
  SELECT t.*, rs.backup_id IS NOT NULL AS listed, rs.st, derr.de,
         t.project_id IS NOT NULL AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id) AS known
  FROM t LEFT JOIN rs ON rs.backup_id = t.bid LEFT JOIN derr ON derr.backup_id = t.bid
  WHERE t.backup_status = 1
),
ro AS (
  SELECT *, CASE WHEN bid IS NULL THEN 'prefailed' WHEN NOT known OR NOT listed THEN 'dropped'
                 WHEN st = 'error' THEN 'failed' WHEN st = 'creating' THEN 'waiting' ELSE 'completed' END AS outcome
  FROM rj
),
recon AS (
  SELECT id, outcome,
    CASE outcome WHEN 'prefailed' THEN 3 WHEN 'failed' THEN 3 WHEN 'waiting' THEN 1 WHEN 'completed' THEN 2 END AS backup_status,
    CASE outcome WHEN 'prefailed' THEN 'The backup creation for the volume ' || coalesce(volume_id, 'None') || ' was prefailed.'
                 WHEN 'failed' THEN 'The status of backup for the volume ' || coalesce(volume_id, 'None') || ' is error.' END AS reason,
    st AS remote_status, outcome = 'failed' AS delete_request,
    CASE WHEN outcome = 'completed' THEN 1 WHEN outcome = 'failed' AND de IS NULL THEN 0 END AS catalog_completed,
    bid, project_id, volume_id, instance_id, incremental
  FROM ro
),
cj AS (
  SELECT t.*, rs.backup_id IS NOT NULL AS listed, derr.de,
         t.project_id IS NOT NULL AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id) AS known
  FROM t LEFT JOIN rs ON rs.backup_id = t.backup_id LEFT JOIN derr ON derr.backup_id = t.backup_id
  WHERE t.backup_status = 1
    AND TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 5 MINUTE >= TIMESTAMP '2026-12-31 23:55:00'
),
co AS (
  SELECT *, CASE WHEN NOT known OR NOT listed THEN 'dropped' WHEN de IS NOT NULL THEN 'cancel_failed' ELSE 'timed_out' END AS outcome
  FROM cj
),
cancel AS (
  SELECT id, outcome, CASE WHEN outcome <> 'dropped' THEN 3 END AS backup_status,
    CASE outcome WHEN 'cancel_failed' THEN 'Backup ' || coalesce(bid, 'None') || ' deletion failed. Need delete manually: ' || substring(de, 1, 64)
                 WHEN 'timed_out' THEN 'Cancel backup ' || coalesce(bid, 'None') || ' because of timeout.' END AS reason,
    outcome = 'timed_out' AS delete_request,
    CASE WHEN outcome = 'timed_out' THEN 0 END AS catalog_completed,
    bid, project_id, volume_id, instance_id
  FROM co
)
SELECT 'create' AS action, 'dispatch' AS source, id AS task_id, CAST(NULL AS VARCHAR) AS backup_id, volume_id, project_id,
       backup_name AS name, incremental, true AS force FROM dispatch WHERE outcome = 'requested'
UNION ALL
SELECT 'delete', 'reconcile', id, bid, volume_id, project_id, NULL, NULL, false FROM recon WHERE delete_request
UNION ALL
SELECT 'delete', 'timeout', id, bid, volume_id, project_id, NULL, NULL, false FROM cancel WHERE delete_request
UNION ALL
SELECT 'delete', 'retention', NULL, backup_id, volume_id, project_id, NULL, NULL, false FROM sweep WHERE action = 'delete'
