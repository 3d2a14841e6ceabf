-- Records, error records and their share per service and bin, last day.
SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS time_bin, service, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS errors, count(*) AS total,
  count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) / count(*) AS error_rate
FROM log_events WHERE ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL ORDER BY time_bin DESC
