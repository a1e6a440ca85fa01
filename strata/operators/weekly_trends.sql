SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start,
  count(DISTINCT user_id) AS weekly_active_users,
  count(DISTINCT ip_address) AS weekly_unique_visitors,
  count(*) AS total_requests,
  CAST(sum(bytes_sent) AS DOUBLE) / 1073741824.0 AS total_gb_transferred,
  avg(response_time_ms) AS avg_response_time,
  CAST(count_if(status_code < 400) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS success_rate,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_events,
  count(DISTINCT CASE WHEN ip_risk_level IN ('high', 'critical') THEN ip_address END) AS risky_ips,
  count(DISTINCT CASE WHEN user_is_premium THEN user_id END) AS premium_users,
  CAST(count_if(user_is_premium) AS BIGINT) AS premium_requests,
  count(DISTINCT user_country) AS countries_active
FROM silver_enriched_events
GROUP BY 1
