SELECT CAST(event_ts AS DATE) AS value_date, user_id, user_name, user_is_premium, user_country,
  count(*) AS activity_score,
  count(DISTINCT CAST(event_ts AS DATE)) AS days_active,
  CAST(count_if(http_method = 'POST') AS BIGINT) AS conversion_actions,
  CAST(count(*) + 5 * count_if(http_method = 'POST')
    + CASE WHEN user_is_premium THEN 2 * count(*) ELSE 0 END AS DOUBLE) AS estimated_value_points,
  CAST(count_if(status_code < 400) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS positive_experience_rate,
  avg(response_time_ms) AS avg_perceived_speed
FROM silver_enriched_events
GROUP BY 1, 2, 3, 4, 5
