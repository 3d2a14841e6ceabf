-- Services whose HTTP requests of the last 10 minutes fail at 10% or more.
SELECT service, count(*) AS requests, count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) AS errors,
  count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) / count(*) AS error_rate
FROM log_events WHERE event_type = 'http_request' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 10 MINUTE AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL HAVING count(*) >= 20 AND count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) / count(*) >= 0.10
ORDER BY error_rate DESC, service ASC NULLS FIRST
