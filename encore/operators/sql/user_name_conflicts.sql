WITH cu AS (SELECT DISTINCT user_id, user_name FROM users)
SELECT user_id,
       coalesce(list_sort(list_distinct(list(user_name) FILTER (WHERE user_name IS NOT NULL))), []) AS names,
       bool_or(user_name IS NULL) AS has_null_name
FROM cu GROUP BY user_id HAVING count(*) >= 2
