WITH {enriched},
plays AS (
  SELECT date_trunc('day', listen_time) AS day, track_genre, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM enriched GROUP BY 1, 2, 3
),
ranked AS (
  SELECT day, track_genre, track_name, play_count,
         row_number() OVER (PARTITION BY day, track_genre
                            ORDER BY play_count DESC, track_name ASC NULLS LAST) AS rank
  FROM plays
),
items AS (
  SELECT strftime(day, '%Y-%m-%dT%H:%M:%S.000Z') AS day, track_genre, track_name,
       CAST(play_count AS VARCHAR) AS play_count, CAST(rank AS VARCHAR) AS rank
FROM ranked WHERE rank <= 3
)
SELECT day, track_genre, track_name, play_count, rank, 'update' AS origin FROM items
UNION ALL
SELECT s.day, s.track_genre, s.track_name, s.play_count, s.rank, 'store'
FROM (SELECT DISTINCT day, track_genre, track_name, play_count, rank FROM top_songs_store) s
WHERE NOT EXISTS (SELECT 1 FROM items i
                  WHERE i.day IS NOT DISTINCT FROM s.day AND i.track_genre IS NOT DISTINCT FROM s.track_genre
                    AND i.rank IS NOT DISTINCT FROM s.rank)
