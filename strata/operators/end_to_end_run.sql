SELECT 'bronze' AS layer, 'logs_web' AS table_name, count(*) AS row_count FROM logs_web
UNION ALL SELECT 'bronze', 'users', count(*) FROM users
UNION ALL SELECT 'bronze', 'ip_reputation', count(*) FROM ip_reputation
UNION ALL SELECT 'silver', 'enriched_events', count(*) FROM silver_enriched_events
UNION ALL SELECT 'gold', 'security_daily_summary', count(*) FROM security_daily_summary
UNION ALL SELECT 'gold', 'top_malicious_ips', count(*) FROM top_malicious_ips
UNION ALL SELECT 'gold', 'user_security_alerts', count(*) FROM user_security_alerts
UNION ALL SELECT 'gold', 'endpoint_performance', count(*) FROM endpoint_performance
UNION ALL SELECT 'gold', 'system_health_hourly', count(*) FROM system_health_hourly
UNION ALL SELECT 'gold', 'server_errors_analysis', count(*) FROM server_errors_analysis
UNION ALL SELECT 'gold', 'user_segment_analytics', count(*) FROM user_segment_analytics
UNION ALL SELECT 'gold', 'geographic_activity', count(*) FROM geographic_activity
UNION ALL SELECT 'gold', 'user_journey_metrics', count(*) FROM user_journey_metrics
UNION ALL SELECT 'gold', 'executive_daily_kpis', count(*) FROM executive_daily_kpis
UNION ALL SELECT 'gold', 'user_value_estimation', count(*) FROM user_value_estimation
UNION ALL SELECT 'gold', 'weekly_trends', count(*) FROM weekly_trends
