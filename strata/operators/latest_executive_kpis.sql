SELECT kpi_date, daily_active_users, premium_user_pct, overall_success_rate, avg_response_time,
  suspicious_event_rate
FROM executive_daily_kpis
ORDER BY kpi_date DESC
LIMIT 1
