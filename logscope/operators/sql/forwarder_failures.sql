-- Forwarder failure events of the last 15 minutes by event type and severity.
SELECT event_type, severity, count(*) AS cnt FROM log_events
WHERE service = 'log-forwarder' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND (coalesce(event_type IN ('message_skipped', 'batch_retry', 'batch_nack', 'batch_failed'), false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false)) GROUP BY ALL
