-- Bins where a service route's exact p95 latency jumps above its baseline.
WITH series AS (SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS bin, service, route, count(*) AS total, quantile_cont(duration_ms, 0.95) AS p95
  FROM log_events WHERE event_type = 'http_request' AND service IS NOT NULL AND route IS NOT NULL AND duration_ms >= 0 AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL),
base AS (
  SELECT service, route, avg(p95) AS b_mean, stddev_samp(p95) AS b_sd, count(p95) AS b_n,
    min(p95) AS b_min, max(p95) AS b_max
  FROM series WHERE bin < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE GROUP BY ALL),
det AS (
  SELECT s.*, b.b_mean, b.b_sd, (s.p95 - b.b_mean) / b.b_sd AS z
  FROM series s JOIN base b ON s.service = b.service AND s.route = b.route
  WHERE s.bin >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND b.b_n >= 2 AND b.b_min <> b.b_max)
SELECT service, route, bin AS time_window_start, bin + INTERVAL 5 MINUTE AS time_window_end, CASE WHEN p95 >= 5000 THEN 'critical' ELSE 'warning' END AS severity, round(z, 3) AS anomaly_score, round(b_mean, 2) AS baseline, round(p95, 2) AS actual, total, CAST(NULL AS BIGINT) AS errors FROM det WHERE z > 1.5 AND total >= 20 AND p95 >= 1000
