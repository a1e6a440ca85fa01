SELECT event_id, parsed_status AS status_code, parsed_bytes AS bytes_sent,
  parsed_latency AS response_time_ms, parsed_flag AS is_suspicious
FROM event_time_parsed
