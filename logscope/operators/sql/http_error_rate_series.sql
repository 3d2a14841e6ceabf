-- Requests, 5xx and 4xx per service and 5-minute bin.
SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS time_bin, service, count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 500) AS errors_5xx,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS errors_4xx,
  count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate
FROM log_events WHERE event_type = 'http_request' GROUP BY ALL ORDER BY time_bin DESC
