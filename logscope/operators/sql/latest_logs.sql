-- The newest log records.
SELECT ingest_timestamp, service, severity, event_type, error_type, error_signature FROM log_events ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 10
