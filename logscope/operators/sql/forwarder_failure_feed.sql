-- The newest forwarder failure events of the last day.
SELECT ingest_timestamp, severity, event_type, error_message, raw_envelope FROM log_events WHERE service = 'log-forwarder' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND (coalesce(event_type IN ('message_skipped', 'batch_retry', 'batch_nack', 'batch_failed'), false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false)) ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 50
