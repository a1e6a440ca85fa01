SELECT 'user' AS key_kind, l.user_id AS key_value, count(*) AS events
FROM logs_web AS l
WHERE l.user_id IS NOT NULL AND l.user_id <> ''
  AND NOT EXISTS (SELECT 1 FROM users AS u WHERE u._id = l.user_id)
GROUP BY l.user_id
UNION ALL
SELECT 'ip', coalesce(l.ip_address, ''), count(*)
FROM logs_web AS l
WHERE l.user_id IS NOT NULL AND l.user_id <> ''
  AND NOT EXISTS (SELECT 1 FROM ip_reputation AS r WHERE r.ip = coalesce(l.ip_address, ''))
GROUP BY coalesce(l.ip_address, '')
