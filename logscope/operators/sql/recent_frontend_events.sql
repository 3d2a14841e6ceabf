-- The newest frontend telemetry.
SELECT ingest_timestamp, severity, event_type, page, api_status, error_type, error_message, source FROM log_events WHERE service = 'frontend' ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 25
