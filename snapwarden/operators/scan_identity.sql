-- Role assignments reduced to project and user id.
WITH ident AS (
  SELECT project_id, user_id, role_name FROM (
    SELECT project_id, role_name,
      CASE WHEN starts_with(user_ref, '{')
             THEN CASE WHEN json_valid(user_ref) AND json_type(user_ref, '$.id') = 'VARCHAR' THEN json_extract_string(user_ref, '$.id') END
           WHEN user_ref <> '' THEN user_ref END AS user_id
    FROM role_assignments)
  WHERE user_id IS NOT NULL
)
SELECT project_id, user_id, role_name FROM ident
