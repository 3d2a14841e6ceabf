-- The newest deployment records.
SELECT ingest_timestamp, service, environment, deployment_sha, severity FROM log_events WHERE event_type = 'deployment' ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 25
