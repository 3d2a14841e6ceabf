-- Records and error records per commit and service.
SELECT deployment_sha, service, count(*) AS total, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS errors,
  CAST(round(CAST(count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS DECIMAL(38, 10)) / count(*), 4) AS DOUBLE) AS error_rate
FROM log_events WHERE deployment_sha IS NOT NULL
GROUP BY ALL ORDER BY errors DESC, total DESC, deployment_sha ASC NULLS FIRST, service ASC NULLS FIRST LIMIT 25
