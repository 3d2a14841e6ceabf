-- Error-severity records of any service.
SELECT ingest_timestamp, source_timestamp, service, environment, severity, insert_id, pubsub_message_id, log_date, deployment_sha, event_type, error_type, error_message, error_signature, route, trace_id, request_id
FROM log_events WHERE severity IN ('ERROR', 'CRITICAL')
