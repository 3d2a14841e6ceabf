-- The frontend service's telemetry.
SELECT ingest_timestamp, source_timestamp, service, environment, severity, insert_id, pubsub_message_id, log_date, event_type, page, api_status, error_type, error_message, source
FROM log_events WHERE service = 'frontend'
