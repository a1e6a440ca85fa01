SELECT date_trunc('hour', event_ts) AS error_hour, url_path, http_method, status_code,
  count(*) AS error_count,
  count(DISTINCT user_id) AS affected_users,
  count(DISTINCT ip_address) AS affected_ips,
  list(user_agent ORDER BY event_ts, event_id, user_agent)[1:5] AS sample_user_agents,
  min(event_ts) AS first_occurrence,
  max(event_ts) AS last_occurrence,
  avg(response_time_ms) AS avg_error_response_time
FROM silver_enriched_events
WHERE status_code >= 500
GROUP BY 1, 2, 3, 4
