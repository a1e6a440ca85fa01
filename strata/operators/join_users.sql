SELECT l.event_id, l.user_id,
  coalesce(nullif(u.username, ''), 'Anonymous') AS user_name,
  coalesce(u.email, '') AS user_email,
  coalesce(nullif(u.role, ''), 'guest') AS user_role,
  coalesce(nullif(u.country, ''), 'XX') AS user_country,
  coalesce(u.is_premium, false) AS user_is_premium
FROM logs_web AS l LEFT JOIN users AS u ON l.user_id = u._id
