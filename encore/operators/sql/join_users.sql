WITH u AS (SELECT DISTINCT user_id, user_name FROM users)
SELECT l.source_key, l.user_id, l.track_id, l.listen_time, l.device, u.user_name
FROM listens l LEFT JOIN u ON l.user_id = u.user_id
