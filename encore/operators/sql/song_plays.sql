WITH {enriched}
SELECT date_trunc('day', listen_time) AS day, track_genre, track_name, CAST(count(*) AS BIGINT) AS play_count
FROM enriched GROUP BY 1, 2, 3
