-- The server snapshot as read, with unknown projects marked.
SELECT instance_id, project_id,
  coalesce(project_id IN (SELECT project_id FROM projects), false) AS known_project,
  CAST(len(attached_volumes) AS INTEGER) AS attachments,
  metadata['backup'] AS opt_in, metadata['retention'] AS retention
FROM servers
