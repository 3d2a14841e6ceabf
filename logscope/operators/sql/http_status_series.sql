-- Requests, 4xx and 5xx per service and bin, last 6 hours.
SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS time_bin, service, count(*) AS requests,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS errors_4xx, count(*) FILTER (WHERE status_code >= 500) AS errors_5xx
FROM log_events WHERE event_type = 'http_request' AND ingest_timestamp >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 6 HOUR AND ingest_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY ALL ORDER BY time_bin ASC
