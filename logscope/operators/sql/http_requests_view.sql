-- HTTP request records with their request fields.
SELECT ingest_timestamp, source_timestamp, service, environment, severity, insert_id, pubsub_message_id, log_date, deployment_sha, method, route, status_code, duration_ms, trace_id, request_id
FROM log_events WHERE event_type = 'http_request'
