-- Deployment records.
SELECT ingest_timestamp, source_timestamp, service, environment, severity, insert_id, pubsub_message_id, log_date, deployment_sha FROM log_events WHERE event_type = 'deployment'
