-- Rows in each logical view.
SELECT view_name, row_count, row_count > 0 AS has_rows FROM (
  SELECT 'http_requests' AS view_name, count(*) FILTER (WHERE event_type = 'http_request') AS row_count FROM log_events
  UNION ALL SELECT 'application_errors', count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) FROM log_events
  UNION ALL SELECT 'frontend_telemetry', count(*) FILTER (WHERE service = 'frontend') FROM log_events
  UNION ALL SELECT 'deployments', count(*) FILTER (WHERE event_type = 'deployment') FROM log_events
  UNION ALL SELECT 'forwarder_health', count(*) FILTER (WHERE service = 'log-forwarder') FROM log_events)
