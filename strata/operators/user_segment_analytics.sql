SELECT CAST(event_ts AS DATE) AS analysis_date, user_is_premium, user_country, user_role,
  count(DISTINCT user_id) AS unique_users,
  count(*) AS total_requests,
  count(DISTINCT url_path) AS unique_pages_visited,
  CAST(count_if(http_method = 'POST') AS BIGINT) AS interactive_actions,
  avg(response_time_ms) AS avg_perceived_latency,
  CAST(count_if(status_code >= 500) AS BIGINT) AS server_errors_encountered,
  CAST(count_if(status_code < 400) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS success_rate_pct,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_activities,
  CAST(count_if(ip_risk_level IN ('high', 'critical')) AS BIGINT) AS high_risk_sessions
FROM silver_enriched_events
GROUP BY 1, 2, 3, 4
