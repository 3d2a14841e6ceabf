-- Rows breaking each ingest data-quality rule.
SELECT 'valid_service' AS rule_name, 'warn' AS action, count(*) FILTER (WHERE service IS NULL) AS violations, count(*) AS total_rows FROM log_events
UNION ALL SELECT 'valid_severity', 'warn', count(*) FILTER (WHERE NOT coalesce(severity IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL'), false)), count(*) FROM log_events
UNION ALL SELECT 'valid_ingest_timestamp', 'drop', count(*) FILTER (WHERE ingest_timestamp IS NULL), count(*) FROM log_events
