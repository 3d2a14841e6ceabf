-- The backend's newest error records of the last hour.
SELECT ingest_timestamp, error_type, error_message, error_signature, route, deployment_sha FROM log_events WHERE service = 'backend' AND severity IN ('ERROR', 'CRITICAL') AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 20
