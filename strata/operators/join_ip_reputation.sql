SELECT l.event_id, l.ip_address,
  coalesce(nullif(r.risk_level, ''), 'unknown') AS ip_risk_level,
  coalesce(nullif(r.threat_type, ''), 'benign') AS ip_threat_type,
  coalesce(r.source, '') AS ip_source
FROM logs_web AS l LEFT JOIN ip_reputation AS r ON l.ip_address = r.ip
