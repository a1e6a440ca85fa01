-- Identified log rows whose event time or status code does not parse (DuckDB).
SELECT event_id, event_ts, user_id, ip_address, http_method, url_path, status_code,
  bytes_sent, response_time_ms, user_agent, is_suspicious, source_file,
  concat_ws(',', CASE WHEN parsed_ts IS NULL THEN 'event_ts' END,
                 CASE WHEN parsed_status IS NULL THEN 'status_code' END) AS reason
FROM event_time_parsed
WHERE user_id IS NOT NULL AND user_id <> '' AND (parsed_ts IS NULL OR parsed_status IS NULL)
