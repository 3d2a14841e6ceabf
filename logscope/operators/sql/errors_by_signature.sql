-- Most frequent (signature, error type, service), last day.
SELECT error_signature, error_type, service, count(*) AS cnt, max(ingest_timestamp) AS last_seen FROM log_events
WHERE severity IN ('ERROR', 'CRITICAL') AND error_signature IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL ORDER BY cnt DESC, error_signature ASC NULLS FIRST, error_type ASC NULLS FIRST, service ASC NULLS FIRST LIMIT 25
