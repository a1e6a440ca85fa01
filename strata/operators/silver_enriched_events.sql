-- The enriched event table (DuckDB): identified, parseable log rows left-joined to
-- user documents by account id and to reputation documents by exact address.
SELECT
  coalesce(l.event_id, '') AS event_id,
  l.parsed_ts AS event_ts,
  l.user_id,
  coalesce(l.ip_address, '') AS ip_address,
  coalesce(l.http_method, '') AS http_method,
  coalesce(l.url_path, '') AS url_path,
  l.parsed_status AS status_code,
  coalesce(l.parsed_bytes, 0) AS bytes_sent,
  coalesce(l.parsed_latency, 0) AS response_time_ms,
  coalesce(l.user_agent, '') AS user_agent,
  coalesce(l.parsed_flag, 0) AS is_suspicious,
  coalesce(nullif(u.username, ''), 'Anonymous') AS user_name,
  coalesce(u.email, '') AS user_email,
  coalesce(nullif(u.role, ''), 'guest') AS user_role,
  coalesce(nullif(u.country, ''), 'XX') AS user_country,
  coalesce(u.is_premium, false) AS user_is_premium,
  coalesce(nullif(r.risk_level, ''), 'unknown') AS ip_risk_level,
  coalesce(nullif(r.threat_type, ''), 'benign') AS ip_threat_type,
  coalesce(r.source, '') AS ip_source
FROM event_time_parsed AS l
LEFT JOIN users AS u ON l.user_id = u._id
LEFT JOIN ip_reputation AS r ON l.ip_address = r.ip
WHERE l.user_id IS NOT NULL AND l.user_id <> ''
  AND l.parsed_ts IS NOT NULL AND l.parsed_status IS NOT NULL
