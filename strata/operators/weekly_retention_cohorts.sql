WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM silver_enriched_events),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
active AS (
  SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS active_users
  FROM weeks JOIN cohorts USING (user_id) GROUP BY ALL
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, weeks_later, cohort_users, active_users, CAST(100.0 * active_users / cohort_users AS DOUBLE) AS retention_pct
FROM active JOIN sizes USING (cohort_week)
