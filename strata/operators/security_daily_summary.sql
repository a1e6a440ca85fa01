SELECT CAST(event_ts AS DATE) AS event_date, ip_risk_level, ip_threat_type,
  count(*) AS total_events,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_events,
  CAST(count_if(status_code >= 400) AS BIGINT) AS error_events,
  CAST(count_if(status_code IN (401, 403)) AS BIGINT) AS auth_failures,
  count(DISTINCT ip_address) AS unique_ips,
  count(DISTINCT user_id) AS unique_users_affected,
  CAST(count_if(user_is_premium) AS BIGINT) AS premium_users_affected
FROM silver_enriched_events
GROUP BY 1, 2, 3
