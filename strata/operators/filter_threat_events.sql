SELECT * FROM silver_enriched_events
WHERE ip_risk_level IN ('medium', 'high', 'critical') OR is_suspicious = 1
