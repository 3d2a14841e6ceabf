-- Rows per (service, event_type, severity).
SELECT service, event_type, severity, count(*) AS cnt FROM log_events GROUP BY ALL ORDER BY cnt DESC
