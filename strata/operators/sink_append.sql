SELECT * FROM logs_web
UNION ALL
SELECT * FROM logs_web
