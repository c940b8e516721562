-- Whether a report is due per period.
SELECT period_seconds,
  NOT EXISTS (SELECT 1 FROM report_log WHERE created_at > TIMESTAMP '2027-01-01 00:00:00' - to_seconds(period_seconds)) AS due,
  (SELECT max(created_at) FROM report_log) AS last_report_at
FROM (VALUES (CAST(43200 AS BIGINT)), (CAST(86400 AS BIGINT))) t(period_seconds)
