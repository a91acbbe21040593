WITH {accepted_enriched},
plays AS (
  SELECT date_trunc('day', listen_time) AS day, track_genre, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM enriched GROUP BY 1, 2, 3
),
ranked AS (
  SELECT day, track_genre, track_name, play_count,
         CAST(row_number() OVER (PARTITION BY day, track_genre
                                 ORDER BY play_count DESC, track_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM plays
)
SELECT * FROM ranked WHERE rank <= 3
