SELECT CAST(event_ts AS DATE) AS kpi_date,
  count(*) AS total_requests,
  count(DISTINCT user_id) AS daily_active_users,
  count(DISTINCT ip_address) AS unique_visitors,
  count(DISTINCT CASE WHEN user_is_premium THEN user_id END) AS premium_active_users,
  count(DISTINCT CASE WHEN NOT user_is_premium THEN user_id END) AS free_active_users,
  CAST(count(DISTINCT CASE WHEN user_is_premium THEN user_id END) AS DOUBLE) * 100.0
    / CAST(count(DISTINCT user_id) AS DOUBLE) AS premium_user_pct,
  CAST(sum(bytes_sent) AS DOUBLE) / 1073741824.0 AS total_gb_transferred,
  CAST(count_if(status_code < 400) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS overall_success_rate,
  avg(response_time_ms) AS avg_response_time,
  quantile_cont(response_time_ms, 0.95) AS p95_response_time,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS total_suspicious_events,
  CAST(count_if(is_suspicious = 1) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS suspicious_event_rate,
  count(DISTINCT CASE WHEN ip_risk_level IN ('high', 'critical') THEN ip_address END) AS high_risk_ips,
  count(DISTINCT CASE WHEN is_suspicious = 1 THEN user_id END) AS users_with_suspicious_activity,
  CAST(count_if(status_code >= 500) AS BIGINT) AS server_errors,
  CAST(count_if(status_code >= 500) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS error_rate_pct,
  count(DISTINCT user_country) AS countries_served
FROM silver_enriched_events
GROUP BY 1
