-- Failing (route, status, service) combinations of the last day.
SELECT route, status_code, service, count(*) AS error_count FROM log_events
WHERE event_type = 'http_request' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND (coalesce(status_code >= 400, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))
GROUP BY ALL ORDER BY error_count DESC, route ASC NULLS FIRST, status_code ASC NULLS FIRST, service ASC NULLS FIRST LIMIT 20
