-- Routes of reported projects with a sender and no receiver list or domain.
WITH rp AS (
  SELECT project_id, project_name FROM projects
  WHERE project_id IN (SELECT s.project_id FROM servers s WHERE lower(s.metadata['backup']) = 'true')
),
ident AS (
  SELECT project_id, user_id, role_name FROM (
    SELECT project_id, role_name,
      CASE WHEN starts_with(user_ref, '{')
             THEN CASE WHEN json_valid(user_ref) AND json_type(user_ref, '$.id') = 'VARCHAR' THEN json_extract_string(user_ref, '$.id') END
           WHEN user_ref <> '' THEN user_ref END AS user_id
    FROM role_assignments)
  WHERE user_id IS NOT NULL
),
emails AS (
  SELECT i.project_id, list_sort(list(u.email)) AS emails, CAST(count(*) AS INTEGER) AS email_count
  FROM ident i JOIN users u ON u.user_id = i.user_id
  WHERE u.email IS NOT NULL AND u.email <> ''
  GROUP BY i.project_id
)
SELECT rp.project_id, CASE WHEN e.emails IS NOT NULL THEN 'members' ELSE 'deferred' END AS route,
       array_to_string(e.emails, ', ') AS recipients
FROM rp LEFT JOIN emails e ON e.project_id = rp.project_id
