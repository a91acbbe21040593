WITH {enriched},
moments AS (
  SELECT user_id, listen_time, lead(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time) AS next_time
  FROM (SELECT DISTINCT user_id, listen_time FROM enriched WHERE user_id IS NOT NULL AND listen_time IS NOT NULL)
),
heard AS (
  SELECT date_trunc('day', e.listen_time) AS day, track_genre, duration_ms,
         CASE WHEN duration_ms IS NULL OR next_time IS NULL THEN duration_ms
              ELSE least(duration_ms, (epoch_us(next_time) - epoch_us(e.listen_time)) // 1000) END AS heard_ms
  FROM enriched e LEFT JOIN moments m ON e.user_id = m.user_id AND e.listen_time = m.listen_time
)
SELECT day, track_genre, CAST(count(*) AS BIGINT) AS listen_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_listen_time, CAST(sum(heard_ms) AS BIGINT) AS heard_time,
       CAST(count(*) FILTER (heard_ms < duration_ms) AS BIGINT) AS cut_short
FROM heard GROUP BY 1, 2
