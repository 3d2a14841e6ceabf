-- Bins where a service route's HTTP failure rate jumps above its baseline.
WITH series AS (SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS bin, service, route, count(*) AS total, count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) AS errors,
    count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) / count(*) AS rate
  FROM log_events WHERE event_type = 'http_request' AND service IS NOT NULL AND route IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL),
base AS (
  SELECT service, route, avg(rate) AS b_mean, stddev_samp(rate) AS b_sd, count(rate) AS b_n,
    min(rate) AS b_min, max(rate) AS b_max
  FROM series WHERE bin < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE GROUP BY ALL),
det AS (
  SELECT s.*, b.b_mean, b.b_sd, (s.rate - b.b_mean) / b.b_sd AS z
  FROM series s JOIN base b ON s.service = b.service AND s.route = b.route
  WHERE s.bin >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 15 MINUTE AND b.b_n >= 2 AND b.b_min <> b.b_max)
SELECT service, route, bin AS time_window_start, bin + INTERVAL 5 MINUTE AS time_window_end, CASE WHEN rate >= 0.25 OR errors >= 10 THEN 'critical' ELSE 'error' END AS severity, round(z, 3) AS anomaly_score, round(b_mean, 4) AS baseline, round(rate, 4) AS actual, total, errors FROM det WHERE z > 1.5 AND total >= 20
