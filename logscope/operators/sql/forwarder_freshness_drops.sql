-- Bins where healthy forwarder heartbeats fall far below their baseline.
WITH series AS (
  SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS bin, service, count(*) AS events FROM log_events
  WHERE service = 'log-forwarder' AND event_type IN ('forwarder_start', 'batch_sent', 'batch_acked', 'health_check', 'ready_check') AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL),
base AS (
  SELECT service, avg(events) AS b_mean, stddev_samp(events) AS b_sd, count(*) AS b_n, min(events) AS b_min, max(events) AS b_max
  FROM series WHERE bin < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE GROUP BY ALL),
seen AS (
  SELECT service, max(ingest_timestamp) AS last_seen FROM log_events
  WHERE service = 'log-forwarder' AND event_type IN ('forwarder_start', 'batch_sent', 'batch_acked', 'health_check', 'ready_check') AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL)
SELECT s.service, s.bin AS time_window_start, s.bin + INTERVAL 5 MINUTE AS time_window_end, 'warning' AS severity,
  round(abs((s.events - b.b_mean) / b.b_sd), 3) AS anomaly_score, round(b.b_mean, 2) AS baseline, CAST(s.events AS DOUBLE) AS actual,
  l.last_seen, CAST((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') // 1000000 - epoch_us(l.last_seen) // 1000000) // 60 AS INTEGER) AS minutes_since_last_seen,
  CAST(NULL AS BIGINT) AS total, CAST(NULL AS BIGINT) AS errors
FROM series s JOIN base b ON s.service = b.service JOIN seen l ON s.service = l.service
WHERE s.bin >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND b.b_n >= 2 AND b.b_min <> b.b_max
  AND s.events < b.b_mean AND (b.b_mean - s.events) / b.b_sd > 1.5
