-- Bins where an error signature occurs far more often than its baseline.
WITH series AS (SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS bin, service, route, error_type, error_signature, count(*) AS occurrences
  FROM log_events WHERE severity IN ('ERROR', 'CRITICAL') AND service IS NOT NULL AND error_signature IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL),
base AS (
  SELECT service, error_type, error_signature, avg(occurrences) AS b_mean, stddev_samp(occurrences) AS b_sd, count(occurrences) AS b_n,
    min(occurrences) AS b_min, max(occurrences) AS b_max
  FROM series WHERE bin < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE GROUP BY ALL),
det AS (
  SELECT s.*, b.b_mean, b.b_sd, (s.occurrences - b.b_mean) / b.b_sd AS z
  FROM series s JOIN base b ON s.service = b.service AND s.error_type = b.error_type AND s.error_signature = b.error_signature
  WHERE s.bin >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND b.b_n >= 2 AND b.b_min <> b.b_max)
SELECT service, route, error_type, error_signature, bin AS time_window_start, bin + INTERVAL 5 MINUTE AS time_window_end, CASE WHEN occurrences >= 10 THEN 'critical' ELSE 'error' END AS severity, round(z, 3) AS anomaly_score, round(b_mean, 2) AS baseline, CAST(occurrences AS DOUBLE) AS actual, CAST(NULL AS BIGINT) AS total, CAST(NULL AS BIGINT) AS errors FROM det WHERE z > 1.5 AND occurrences >= 3
