SELECT coalesce(event_id, '') AS event_id, coalesce(ip_address, '') AS ip_address,
  coalesce(http_method, '') AS http_method, coalesce(url_path, '') AS url_path,
  coalesce(user_agent, '') AS user_agent, coalesce(parsed_bytes, 0) AS bytes_sent,
  coalesce(parsed_latency, 0) AS response_time_ms, coalesce(parsed_flag, 0) AS is_suspicious
FROM event_time_parsed
