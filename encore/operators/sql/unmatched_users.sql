SELECT user_id, CAST(count(*) AS BIGINT) AS listens
FROM listens
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id
