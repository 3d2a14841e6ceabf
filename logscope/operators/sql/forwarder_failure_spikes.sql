-- Bins where forwarder failures rise above their baseline.
WITH series AS (SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS bin, service, event_type, count(*) AS events
  FROM log_events WHERE service = 'log-forwarder' AND (coalesce(event_type IN ('message_skipped', 'batch_retry', 'batch_nack', 'batch_failed'), false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false)) AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL),
base AS (
  SELECT service, event_type, avg(events) AS b_mean, stddev_samp(events) AS b_sd, count(events) AS b_n,
    min(events) AS b_min, max(events) AS b_max
  FROM series WHERE bin < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE GROUP BY ALL),
det AS (
  SELECT s.*, b.b_mean, b.b_sd, (s.events - b.b_mean) / b.b_sd AS z
  FROM series s JOIN base b ON s.service = b.service AND s.event_type = b.event_type
  WHERE s.bin >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND b.b_n >= 2 AND b.b_min <> b.b_max)
SELECT service, event_type, bin AS time_window_start, bin + INTERVAL 5 MINUTE AS time_window_end, CASE WHEN events >= 5 THEN 'error' ELSE 'warning' END AS severity, round(z, 3) AS anomaly_score, round(b_mean, 2) AS baseline, CAST(events AS DOUBLE) AS actual, CAST(NULL AS BIGINT) AS total, CAST(NULL AS BIGINT) AS errors FROM det WHERE z > 1.5 AND events > 0
