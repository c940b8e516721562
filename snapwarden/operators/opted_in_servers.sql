-- Servers opted in through the exact metadata key backup, value lower-cased equal to true.
SELECT s.instance_id, s.project_id FROM servers s WHERE lower(s.metadata['backup']) = 'true'
