-- Forwarder sent batches, skipped messages and errors per 15-minute bin, last day.
SELECT to_timestamp((epoch_us(ingest_timestamp) // 900000000) * 900) AS time_bin, count(*) FILTER (WHERE event_type = 'batch_sent') AS batches_sent,
  count(*) FILTER (WHERE event_type = 'message_skipped') AS messages_skipped, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS errors
FROM log_events WHERE service = 'log-forwarder' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL ORDER BY time_bin DESC
