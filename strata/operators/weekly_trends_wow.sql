SELECT w.week_start, w.total_requests, w.weekly_active_users,
  p.total_requests AS prev_total_requests, p.weekly_active_users AS prev_weekly_active_users,
  CASE WHEN p.total_requests <> 0 THEN CAST(w.total_requests - p.total_requests AS DOUBLE) * 100.0 / CAST(p.total_requests AS DOUBLE) END AS requests_change_pct,
  CASE WHEN p.weekly_active_users <> 0 THEN CAST(w.weekly_active_users - p.weekly_active_users AS DOUBLE) * 100.0 / CAST(p.weekly_active_users AS DOUBLE) END AS users_change_pct
FROM weekly_trends AS w
LEFT JOIN weekly_trends AS p ON p.week_start = CAST(w.week_start - INTERVAL 7 DAY AS DATE)
