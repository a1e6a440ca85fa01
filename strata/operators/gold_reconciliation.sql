SELECT t.table_name, t.gold_events, s.silver_rows, t.gold_events = s.silver_rows AS balanced
FROM (
  SELECT 'security_daily_summary' AS table_name, CAST(coalesce(sum(total_events), 0) AS BIGINT) AS gold_events FROM security_daily_summary
  UNION ALL SELECT 'endpoint_performance', CAST(coalesce(sum(total_requests), 0) AS BIGINT) FROM endpoint_performance
  UNION ALL SELECT 'system_health_hourly', CAST(coalesce(sum(total_requests), 0) AS BIGINT) FROM system_health_hourly
  UNION ALL SELECT 'user_segment_analytics', CAST(coalesce(sum(total_requests), 0) AS BIGINT) FROM user_segment_analytics
  UNION ALL SELECT 'executive_daily_kpis', CAST(coalesce(sum(total_requests), 0) AS BIGINT) FROM executive_daily_kpis
  UNION ALL SELECT 'weekly_trends', CAST(coalesce(sum(total_requests), 0) AS BIGINT) FROM weekly_trends
  UNION ALL SELECT 'user_journey_metrics', CAST(coalesce(sum(page_views), 0) AS BIGINT) FROM user_journey_metrics
  UNION ALL SELECT 'user_value_estimation', CAST(coalesce(sum(activity_score), 0) AS BIGINT) FROM user_value_estimation
) AS t, (SELECT count(*) AS silver_rows FROM silver_enriched_events) AS s
