-- The newest error records.
SELECT ingest_timestamp, service, environment, severity, event_type, error_type, error_message, error_signature, route, trace_id, request_id, deployment_sha
FROM log_events WHERE severity IN ('ERROR', 'CRITICAL') ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 50
