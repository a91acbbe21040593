SELECT DISTINCT user_id, user_name FROM users
