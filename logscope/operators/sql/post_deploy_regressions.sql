-- Service failure-rate spikes within two hours after a deployment first seen in the last week.
WITH series AS (
  SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS bin, service, count(*) AS total, count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) AS errors,
    count(*) FILTER (WHERE (coalesce(status_code >= 500, false) OR coalesce(severity IN ('ERROR', 'CRITICAL'), false))) / count(*) AS rate
  FROM log_events WHERE event_type = 'http_request' AND service IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL),
base AS (
  SELECT service, avg(rate) AS b_mean, stddev_samp(rate) AS b_sd, count(*) AS b_n, min(rate) AS b_min, max(rate) AS b_max
  FROM series WHERE bin < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 MINUTE GROUP BY ALL),
hits AS (
  SELECT s.*, b.b_mean, (s.rate - b.b_mean) / b.b_sd AS z FROM series s JOIN base b ON s.service = b.service
  WHERE s.bin >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 MINUTE AND b.b_n >= 2 AND b.b_min <> b.b_max),
deploys AS (
  SELECT service, deployment_sha, min(ingest_timestamp) AS deployed_at FROM log_events
  WHERE event_type = 'deployment' AND service IS NOT NULL AND deployment_sha IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL)
SELECT h.service, d.deployment_sha, d.deployed_at, h.bin AS time_window_start, h.bin + INTERVAL 5 MINUTE AS time_window_end,
  CASE WHEN h.rate >= 0.25 OR h.errors >= 10 THEN 'critical' ELSE 'error' END AS severity, round(h.z, 3) AS anomaly_score,
  round(h.b_mean, 4) AS baseline, round(h.rate, 4) AS actual, h.total, h.errors
FROM hits h JOIN deploys d ON h.service = d.service AND d.deployed_at <= h.bin AND h.bin <= d.deployed_at + INTERVAL 2 HOUR
WHERE h.z > 1.5 AND h.total >= 20
