-- The report log pruned to ten report periods.
SELECT id, sender, created_at FROM report_log
WHERE NOT (SELECT count(*) = 0 FROM report_log WHERE created_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 43200 SECOND) OR created_at >= TIMESTAMP '2026-12-27 00:00:00'
