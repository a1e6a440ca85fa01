SELECT user_name, user_email, calculated_risk_score, suspicious_activities, high_risk_ip_usage
FROM user_security_alerts
WHERE alert_date >= CAST(TIMESTAMP '2024-03-31 23:59:59' AS DATE) - INTERVAL 1 DAY
ORDER BY calculated_risk_score DESC, user_id, alert_date, user_name, user_email, user_country
LIMIT 10
