-- Forwarders silent for more than 10 whole minutes.
SELECT service, last_seen, minutes_since_last_seen FROM (
  SELECT service, max(ingest_timestamp) AS last_seen,
    CAST((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') // 1000000 - epoch_us(max(ingest_timestamp)) // 1000000) // 60 AS INTEGER) AS minutes_since_last_seen
  FROM log_events WHERE service = 'log-forwarder' AND event_type IN ('forwarder_start', 'batch_sent', 'batch_acked', 'health_check', 'ready_check') AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY service)
WHERE minutes_since_last_seen > 10
