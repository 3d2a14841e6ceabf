-- Error signatures seen three or more times in the last 15 minutes.
SELECT service, error_type, error_signature, count(*) AS occurrences FROM log_events
WHERE severity IN ('ERROR', 'CRITICAL') AND error_signature IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL HAVING count(*) >= 3 ORDER BY occurrences DESC, service ASC NULLS FIRST, error_type ASC NULLS FIRST, error_signature ASC NULLS FIRST
