SELECT url_path, http_method, date_trunc('hour', event_ts) AS performance_hour,
  count(*) AS total_requests,
  CAST(count_if(status_code BETWEEN 200 AND 299) AS BIGINT) AS success_count,
  CAST(count_if(status_code BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
  CAST(count_if(status_code >= 500) AS BIGINT) AS server_errors,
  CAST(count_if(status_code < 500) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS availability_pct,
  quantile_cont(response_time_ms, 0.5) AS p50_latency_ms,
  quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
  quantile_cont(response_time_ms, 0.99) AS p99_latency_ms,
  avg(response_time_ms) AS avg_latency_ms,
  max(response_time_ms) AS max_latency_ms,
  CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent,
  avg(bytes_sent) AS avg_bytes_per_request
FROM silver_enriched_events
GROUP BY 1, 2, 3
