-- Visits of each user, split where more than 30 minutes pass between requests (DuckDB).
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS page_views,
  count(DISTINCT url_path) AS unique_pages, first(url_path ORDER BY t, event_id, url_path) AS entry_page,
  last(url_path ORDER BY t, event_id, url_path) AS exit_page, count(*) FILTER (http_method = 'POST') AS actions_taken
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t) AS visit
  FROM (
    SELECT user_id, parsed_ts AS t, coalesce(event_id, '') AS event_id, coalesce(url_path, '') AS url_path, http_method,
      CASE WHEN parsed_ts - lag(parsed_ts) OVER (PARTITION BY user_id ORDER BY parsed_ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM event_time_parsed)
    WHERE user_id <> '' AND parsed_ts IS NOT NULL
  )
)
GROUP BY user_id, visit
