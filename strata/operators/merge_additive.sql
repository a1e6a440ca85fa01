SELECT date_trunc('hour', event_ts) AS health_hour,
  count(*) AS total_requests,
  CAST(count_if(status_code = 200) AS BIGINT) AS http_200_ok,
  CAST(count_if(status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
  CAST(count_if(status_code >= 500) AS BIGINT) AS http_5xx,
  CAST(count_if(is_suspicious = 1) AS BIGINT) AS suspicious_events,
  CAST(count_if(ip_risk_level IN ('high', 'critical')) AS BIGINT) AS high_risk_events,
  CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent
FROM silver_enriched_events
GROUP BY 1
