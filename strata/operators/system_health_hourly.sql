SELECT date_trunc('hour', event_ts) AS health_hour,
  count(*) AS total_requests,
  count(DISTINCT user_id) AS active_users,
  count(DISTINCT ip_address) AS unique_ips,
  CAST(count_if(status_code = 200) AS BIGINT) AS http_200_ok,
  CAST(count_if(status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
  CAST(count_if(status_code >= 500) AS BIGINT) AS http_5xx,
  CAST(count_if(status_code >= 500) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS error_rate_pct,
  avg(response_time_ms) AS avg_response_time,
  quantile_cont(response_time_ms, 0.95) AS p95_response_time,
  CAST(sum(bytes_sent) AS DOUBLE) / 1048576.0 AS total_mb_sent,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_events,
  CAST(count_if(ip_risk_level IN ('high', 'critical')) AS BIGINT) AS high_risk_events
FROM silver_enriched_events
GROUP BY 1
