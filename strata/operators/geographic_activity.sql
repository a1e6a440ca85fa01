SELECT CAST(event_ts AS DATE) AS activity_date, user_country,
  count(*) AS total_requests,
  count(DISTINCT user_id) AS unique_users,
  count(DISTINCT ip_address) AS unique_ips,
  CAST(count_if(user_is_premium) AS BIGINT) AS premium_users,
  CAST(count_if(NOT user_is_premium) AS BIGINT) AS free_users,
  avg(response_time_ms) AS avg_latency_ms,
  quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
  CAST(count_if(status_code >= 500) AS BIGINT) AS server_errors,
  CAST(count_if(status_code < 400) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS success_rate_pct,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_events,
  CAST(count_if(ip_risk_level IN ('high', 'critical')) AS BIGINT) AS high_risk_events,
  count(DISTINCT CASE WHEN ip_risk_level IN ('high', 'critical') THEN ip_address END) AS risky_ips_count
FROM silver_enriched_events
WHERE user_country <> '' AND user_country <> 'XX'
GROUP BY 1, 2
