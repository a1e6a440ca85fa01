SELECT * FROM (
  SELECT attack_date, url_path, attack_count, attacking_ips,
    CAST(row_number() OVER (PARTITION BY attack_date ORDER BY attack_count DESC, url_path) AS INTEGER) AS rank
  FROM (
    SELECT CAST(event_ts AS DATE) AS attack_date, url_path, count(*) AS attack_count,
      count(DISTINCT ip_address) AS attacking_ips
    FROM silver_enriched_events
    WHERE ip_risk_level IN ('high', 'critical') AND status_code IN (401, 403, 404)
    GROUP BY 1, 2
  ) AS counted
) AS ranked
WHERE rank <= 10
