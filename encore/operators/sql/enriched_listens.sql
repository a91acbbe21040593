accepted_files AS (
  SELECT source_key FROM landing_files
  WHERE header IS NOT NULL
    AND len(list_filter(['user_id', 'track_id', 'listen_time'],
        lambda c: NOT list_contains(list_transform(string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
                                              lambda n: regexp_replace(n, '^"(.*)"$', '\1')), c))) = 0
),
accepted_listens AS (
  SELECT * FROM listens WHERE source_key IN (SELECT source_key FROM accepted_files)
),
clean_songs_ AS (
  SELECT DISTINCT track_id, track_name, track_genre, artists, album_name, duration_ms FROM songs
),
clean_users_ AS (
  SELECT DISTINCT user_id, user_name FROM users
),
enriched AS (
  SELECT l.source_key, l.user_id, l.track_id,
         CASE WHEN regexp_full_match(trim(l.listen_time),
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?Z?')
              THEN try_cast(replace(regexp_replace(trim(l.listen_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP)
         END AS listen_time,
         l.device, s.track_name, s.track_genre,
         coalesce(s.artists, 'Unknown') AS artists,
         coalesce(s.album_name, 'Unknown') AS album_name,
         CAST(trunc(try_cast(trim(s.duration_ms) AS DECIMAL(38, 10))) AS BIGINT) AS duration_ms,
         u.user_name
  FROM {listens} l
  LEFT JOIN clean_songs_ s ON l.track_id = s.track_id
  LEFT JOIN clean_users_ u ON l.user_id = u.user_id
)
