SELECT user_id, user_name, user_role, user_is_premium,
  CAST(min(event_ts) AS DATE) AS journey_date,
  count(*) AS page_views,
  count(DISTINCT url_path) AS unique_pages,
  min(event_ts) AS session_start,
  max(event_ts) AS session_end,
  date_diff('minute', min(event_ts), max(event_ts)) AS session_duration_minutes,
  list(url_path ORDER BY event_ts, event_id, url_path)[1:5] AS navigation_path,
  CAST(count_if(http_method = 'POST') AS BIGINT) AS actions_taken,
  CAST(count_if(status_code = 200) AS BIGINT) AS successful_loads,
  CAST(count_if(status_code = 404) AS BIGINT) AS not_found_errors,
  CAST(count_if(status_code >= 500) AS BIGINT) AS server_errors_faced,
  avg(response_time_ms) AS avg_load_time
FROM silver_enriched_events
GROUP BY 1, 2, 3, 4
