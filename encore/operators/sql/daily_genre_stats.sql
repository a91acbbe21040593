WITH {accepted_enriched},
per_group AS (
  SELECT date_trunc('day', listen_time) AS day, track_genre,
         CAST(count(*) AS BIGINT) AS listen_count,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_listeners,
         CAST(sum(duration_ms) AS BIGINT) AS total_listen_time
  FROM enriched GROUP BY 1, 2
)
SELECT day, track_genre, listen_count, unique_listeners, total_listen_time,
       CASE WHEN unique_listeners > 0
            THEN ((total_listen_time * 200000 + unique_listeners) // (2 * unique_listeners)) / 100000
            ELSE 0.0 END AS avg_listen_time_per_user
FROM per_group
