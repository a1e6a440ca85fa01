SELECT * FROM (
  SELECT user_id, user_name, user_email, user_country, CAST(event_ts AS DATE) AS alert_date,
    CAST(count_if(ip_risk_level IN ('high', 'critical')) AS BIGINT) AS high_risk_ip_usage,
    CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_activities,
    CAST(count_if(status_code = 401) AS BIGINT) AS failed_auth_attempts,
    count(DISTINCT ip_address) AS distinct_ips_used,
    CAST(count_if(hour(event_ts) < 6 OR hour(event_ts) > 22) AS BIGINT) AS off_hours_activity,
    CAST(count_if(is_suspicious = 1) * 10 + count_if(ip_risk_level = 'critical') * 20
      + count_if(ip_risk_level = 'high') * 10 + count(DISTINCT ip_address) * 2 AS BIGINT) AS calculated_risk_score
  FROM silver_enriched_events
  GROUP BY 1, 2, 3, 4, 5
) AS scored
WHERE calculated_risk_score > 50
