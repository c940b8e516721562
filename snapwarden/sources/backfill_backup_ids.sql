-- Short ids from version 4 UUIDs of listed backups.
WITH ids AS (SELECT DISTINCT backup_id FROM remote_backups WHERE backup_id IS NOT NULL),
v AS (
  SELECT backup_id,
    regexp_matches(backup_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') AS ok,
    lower(substring(backup_id, 16, 3) || substring(backup_id, 10, 4) || substring(backup_id, 1, 8)) AS h
  FROM ids
),
n AS (
  SELECT backup_id, ok, CASE WHEN ok THEN list_reduce(list_transform(string_split(h, ''), lambda c: CAST(strpos('0123456789abcdef', c) - 1 AS BIGINT)), lambda a, b: a * 16 + b) END AS num
  FROM v
)
SELECT backup_id, CASE WHEN ok THEN array_to_string(list_transform(range(12), lambda i: substring('abcdefghijklmnopqrstuvwxyz234567', CAST(((num >> (5 * (11 - i))) & 31) + 1 AS INTEGER), 1)), '') END AS short_id
FROM n
