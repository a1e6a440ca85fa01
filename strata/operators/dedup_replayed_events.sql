SELECT event_id, event_ts, user_id, ip_address, http_method, url_path, status_code, bytes_sent,
  response_time_ms, user_agent, is_suspicious, min(source_file) AS first_source_file, count(*) AS copies
FROM logs_web
GROUP BY ALL
