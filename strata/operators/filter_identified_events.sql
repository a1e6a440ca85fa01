SELECT * FROM logs_web WHERE user_id IS NOT NULL AND user_id <> ''
