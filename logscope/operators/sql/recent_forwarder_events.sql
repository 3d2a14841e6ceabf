-- The newest forwarder events.
SELECT ingest_timestamp, severity, event_type, error_message, raw_envelope FROM log_events WHERE service = 'log-forwarder' ORDER BY ingest_timestamp DESC, insert_id ASC NULLS LAST LIMIT 50
