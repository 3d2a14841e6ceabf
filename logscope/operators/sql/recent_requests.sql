-- The newest HTTP requests.
SELECT ingest_timestamp, service, environment, severity, method, route, status_code, duration_ms, trace_id, request_id, deployment_sha
FROM log_events WHERE event_type = 'http_request' ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 100
