SELECT user_country, CAST(sum(total_requests) AS BIGINT) AS requests,
  CAST(sum(unique_users) AS BIGINT) AS users, avg(success_rate_pct) AS avg_success_rate
FROM geographic_activity
WHERE activity_date >= CAST(TIMESTAMP '2024-03-31 23:59:59' AS DATE) - INTERVAL 7 DAY
GROUP BY user_country
ORDER BY requests DESC, user_country
LIMIT 5
