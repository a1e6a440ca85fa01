-- Entries (2xx) by users refused (401, 403) from the same address in the hour before,
-- when it was refused on at least five accounts (DuckDB).
WITH known AS (
  SELECT user_id, ip_address, parsed_ts AS t, parsed_status AS status
  FROM event_time_parsed WHERE user_id <> '' AND ip_address <> '' AND parsed_ts IS NOT NULL
), suspect AS (
  SELECT e.user_id, e.ip_address, e.t, count(DISTINCT r.user_id) AS tried
  FROM known AS e JOIN known AS r
    ON r.ip_address = e.ip_address AND r.t >= e.t - INTERVAL 60 MINUTE AND r.t < e.t AND r.status IN (401, 403)
  WHERE e.status BETWEEN 200 AND 299
  GROUP BY e.user_id, e.ip_address, e.t
  HAVING tried >= 5 AND bool_or(r.user_id = e.user_id)
)
SELECT user_id, ip_address, min(t) AS first_entry, max(t) AS last_entry, arg_min(tried, t) AS accounts_tried
FROM suspect GROUP BY user_id, ip_address
