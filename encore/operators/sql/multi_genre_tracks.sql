WITH cs AS (
  SELECT DISTINCT track_id, track_name, track_genre, artists, album_name, duration_ms FROM songs
),
multi AS (
  SELECT track_id, CAST(count(*) AS BIGINT) AS song_rows,
         list_sort(list_distinct(list(track_genre) FILTER (WHERE track_genre IS NOT NULL))) AS genres
  FROM cs GROUP BY track_id HAVING count(*) >= 2
),
plays AS (SELECT track_id, CAST(count(*) AS BIGINT) AS listens FROM listens GROUP BY track_id)
SELECT m.track_id, m.song_rows, coalesce(m.genres, []) AS genres, coalesce(p.listens, 0) AS listens,
       coalesce(p.listens, 0) * (m.song_rows - 1) AS enriched_extra
FROM multi m LEFT JOIN plays p ON m.track_id = p.track_id
