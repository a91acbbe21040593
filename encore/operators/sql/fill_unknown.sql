WITH s AS (SELECT DISTINCT track_id, track_name, track_genre, artists, album_name, duration_ms FROM songs)
SELECT l.source_key, l.user_id, l.track_id, l.listen_time, l.device,
       s.track_name, s.track_genre, coalesce(s.artists, 'Unknown') AS artists,
       coalesce(s.album_name, 'Unknown') AS album_name, s.duration_ms
FROM listens l LEFT JOIN s ON l.track_id = s.track_id
