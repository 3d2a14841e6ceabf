-- The newest healthy forwarder heartbeats.
SELECT ingest_timestamp, severity, event_type, error_message FROM log_events WHERE service = 'log-forwarder' AND event_type IN ('forwarder_start', 'batch_sent', 'batch_acked', 'health_check', 'ready_check') ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 25
