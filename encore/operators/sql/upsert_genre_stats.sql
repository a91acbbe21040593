WITH {enriched},
per_group AS (
  SELECT date_trunc('day', listen_time) AS day, track_genre,
         CAST(count(*) AS BIGINT) AS listen_count,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_listeners,
         CAST(sum(duration_ms) AS BIGINT) AS total_listen_time
  FROM enriched GROUP BY 1, 2
),
stats AS (
  SELECT *, CASE WHEN unique_listeners > 0
                 THEN ((total_listen_time * 200000 + unique_listeners) // (2 * unique_listeners)) / 100000
                 ELSE 0.0 END AS avg_listen_time_per_user
  FROM per_group
),
items AS (
  SELECT strftime(day, '%Y-%m-%dT%H:%M:%S.000Z') AS day, track_genre,
       CAST(listen_count AS VARCHAR) AS listen_count,
       CAST(unique_listeners AS VARCHAR) AS unique_listeners,
       CAST(total_listen_time AS VARCHAR) AS total_listen_time,
       CAST(avg_listen_time_per_user AS VARCHAR) AS avg_listen_time_per_user
FROM stats
)
SELECT day, track_genre, listen_count, unique_listeners, total_listen_time, avg_listen_time_per_user, 'update' AS origin
FROM items
UNION ALL
SELECT s.day, s.track_genre, s.listen_count, s.unique_listeners, s.total_listen_time, s.avg_listen_time_per_user, 'store'
FROM (SELECT DISTINCT day, track_genre, listen_count, unique_listeners, total_listen_time, avg_listen_time_per_user
      FROM genre_stats_store) s
WHERE NOT EXISTS (SELECT 1 FROM items i
                  WHERE i.day IS NOT DISTINCT FROM s.day AND i.track_genre IS NOT DISTINCT FROM s.track_genre)
