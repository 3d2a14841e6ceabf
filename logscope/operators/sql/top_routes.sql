-- Busiest (route, method, service) of the last day.
SELECT route, method, service, count(*) AS requests FROM log_events
WHERE event_type = 'http_request' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL ORDER BY requests DESC, route ASC NULLS FIRST, method ASC NULLS FIRST, service ASC NULLS FIRST LIMIT 25
