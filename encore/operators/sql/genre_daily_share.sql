WITH {accepted_enriched},
g AS (
  SELECT date_trunc('day', listen_time) AS day, track_genre,
         CAST(count(*) AS BIGINT) AS listen_count,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_listeners
  FROM enriched GROUP BY 1, 2
),
d AS (
  SELECT date_trunc('day', listen_time) AS day,
         CAST(count(*) AS BIGINT) AS day_listen_count,
         CAST(count(DISTINCT user_id) AS BIGINT) AS day_listeners
  FROM enriched GROUP BY 1
)
SELECT g.day, g.track_genre, g.listen_count, d.day_listen_count,
       CASE WHEN d.day_listen_count > 0
            THEN ((g.listen_count * 200000 + d.day_listen_count) // (2 * d.day_listen_count)) / 100000
            ELSE 0.0 END AS play_share,
       g.unique_listeners, d.day_listeners,
       CASE WHEN d.day_listeners > 0
            THEN ((g.unique_listeners * 200000 + d.day_listeners) // (2 * d.day_listeners)) / 100000
            ELSE 0.0 END AS listener_share
FROM g JOIN d ON g.day IS NOT DISTINCT FROM d.day
