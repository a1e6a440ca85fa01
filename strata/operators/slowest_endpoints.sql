SELECT url_path, http_method, avg(avg_latency_ms) AS avg_latency, CAST(sum(total_requests) AS BIGINT) AS requests
FROM endpoint_performance
WHERE performance_hour >= TIMESTAMP '2024-03-31 23:59:59' - INTERVAL 1 HOUR
GROUP BY url_path, http_method
ORDER BY avg_latency DESC, url_path, http_method
LIMIT 10
