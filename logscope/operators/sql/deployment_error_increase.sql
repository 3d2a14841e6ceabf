-- Commit ids with three or more error records in the last 30 minutes.
SELECT deployment_sha, service, count(*) AS total, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS errors FROM log_events
WHERE deployment_sha IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 MINUTE AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL HAVING count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) >= 3 ORDER BY errors DESC, deployment_sha ASC NULLS FIRST, service ASC NULLS FIRST
