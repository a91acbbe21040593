WITH counted AS (
  SELECT track_genre, count(*) AS n FROM songs WHERE track_genre IS NOT NULL GROUP BY 1
)
SELECT lower(trim(track_genre)) AS genre, list_sort(list(track_genre)) AS spellings,
       CAST(sum(n) AS BIGINT) AS song_rows
FROM counted GROUP BY 1 HAVING count(*) >= 2
