-- Every catalog row's cutoff: its instance's valid override, else the default.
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
expired AS (SELECT * FROM bk WHERE created_at < cutoff)
SELECT id, instance_id, cutoff, source FROM bk
