-- Frontend error records by page, error type and API status, last day.
SELECT page, error_type, api_status, count(*) AS errors FROM log_events
WHERE service = 'frontend' AND severity IN ('ERROR', 'CRITICAL') AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL ORDER BY errors DESC, page ASC NULLS FIRST, error_type ASC NULLS FIRST, api_status ASC NULLS FIRST LIMIT 25
