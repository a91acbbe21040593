SELECT DISTINCT track_id, track_name, track_genre, artists, album_name, duration_ms FROM songs
