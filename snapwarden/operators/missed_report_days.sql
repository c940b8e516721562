-- Days from 2026-10-01 to 2026-12-31 with no report logged.
WITH days AS (SELECT CAST(d AS DATE) AS report_day FROM range(TIMESTAMP '2026-10-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT report_day, (SELECT max(created_at) FROM report_log WHERE created_at < report_day) AS previous_report_at
FROM days WHERE NOT EXISTS (SELECT 1 FROM report_log WHERE CAST(created_at AS DATE) = report_day)
