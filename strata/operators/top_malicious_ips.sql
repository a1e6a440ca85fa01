SELECT ip_address, date_trunc('hour', event_ts) AS event_hour, ip_risk_level, ip_threat_type, ip_source,
  count(*) AS request_count,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_count,
  CAST(count_if(status_code = 404) AS BIGINT) AS not_found_attempts,
  CAST(count_if(status_code >= 500) AS BIGINT) AS server_errors_caused,
  count(DISTINCT url_path) AS unique_urls_accessed,
  count(DISTINCT user_id) AS unique_users_targeted,
  avg(response_time_ms) AS avg_response_time
FROM silver_enriched_events
WHERE ip_risk_level IN ('high', 'critical', 'medium') OR is_suspicious = 1
GROUP BY 1, 2, 3, 4, 5
