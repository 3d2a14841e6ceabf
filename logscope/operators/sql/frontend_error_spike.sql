-- Frontend pages and error types with five or more errors in the last 10 minutes.
SELECT page, error_type, count(*) AS errors FROM log_events
WHERE service = 'frontend' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 10 MINUTE AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND (coalesce(event_type = 'api_error', false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))
GROUP BY ALL HAVING count(*) >= 5 ORDER BY errors DESC, page ASC NULLS FIRST, error_type ASC NULLS FIRST
