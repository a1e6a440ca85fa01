SELECT column_name, count(*) AS total_rows,
  CAST(count_if(v IS NULL) AS BIGINT) AS null_rows,
  CAST(count_if(v = '') AS BIGINT) AS empty_rows,
  CAST(count_if(v IS NOT NULL AND v <> '' AND bad) AS BIGINT) AS invalid_rows
FROM (
  SELECT 'event_id' AS column_name, event_id AS v, false AS bad FROM event_time_parsed
  UNION ALL SELECT 'event_ts', event_ts, parsed_ts IS NULL FROM event_time_parsed
  UNION ALL SELECT 'user_id', user_id, false FROM event_time_parsed
  UNION ALL SELECT 'ip_address', ip_address, false FROM event_time_parsed
  UNION ALL SELECT 'http_method', http_method, false FROM event_time_parsed
  UNION ALL SELECT 'url_path', url_path, false FROM event_time_parsed
  UNION ALL SELECT 'status_code', status_code, parsed_status IS NULL FROM event_time_parsed
  UNION ALL SELECT 'bytes_sent', bytes_sent, parsed_bytes IS NULL FROM event_time_parsed
  UNION ALL SELECT 'response_time_ms', response_time_ms, parsed_latency IS NULL FROM event_time_parsed
  UNION ALL SELECT 'user_agent', user_agent, false FROM event_time_parsed
  UNION ALL SELECT 'is_suspicious', is_suspicious, parsed_flag IS NULL OR parsed_flag NOT IN (0, 1) FROM event_time_parsed
) AS cells
GROUP BY column_name
