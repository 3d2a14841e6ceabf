-- Highest exact p95 duration per (route, service) over the last day.
SELECT route, service, quantile_cont(duration_ms, 0.95) AS p95_ms, count(*) AS request_count
FROM log_events WHERE event_type = 'http_request' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND duration_ms IS NOT NULL
GROUP BY ALL ORDER BY p95_ms DESC, request_count DESC, route ASC NULLS FIRST, service ASC NULLS FIRST LIMIT 25
