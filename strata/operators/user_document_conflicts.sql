SELECT _id, sum(n) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM (
  SELECT _id, username, email, role, country, created_at, is_premium, risk_score, count(*) AS n
  FROM users
  GROUP BY ALL
) AS v
GROUP BY _id
HAVING sum(n) > 1
