-- The log forwarder's own events.
SELECT ingest_timestamp, source_timestamp, service, environment, severity, insert_id, pubsub_message_id, log_date, event_type, error_message, raw_envelope FROM log_events WHERE service = 'log-forwarder'
