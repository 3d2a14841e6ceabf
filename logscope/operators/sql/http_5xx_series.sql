-- HTTP 5xx responses per service and 5-minute bin.
SELECT to_timestamp((epoch_us(ingest_timestamp) // 300000000) * 300) AS time_bin, service, count(*) AS error_count
FROM log_events WHERE event_type = 'http_request' AND status_code >= 500 GROUP BY ALL ORDER BY time_bin DESC
