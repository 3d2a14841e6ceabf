-- Deployment records of the last 30 days, newest first.
SELECT ingest_timestamp, service, environment, deployment_sha, severity FROM log_events
WHERE event_type = 'deployment' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' ORDER BY ingest_timestamp DESC
