WITH checked AS (
  SELECT l.*,
         user_id IS NULL AS no_user, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS odd_user,
         track_id IS NULL AS no_track, track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM songs) AS odd_track,
         listen_time IS NULL AS no_time,
         listen_time IS NOT NULL AND (NOT regexp_full_match(trim(listen_time),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?')
           OR try_cast(replace(regexp_replace(trim(listen_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) IS NULL) AS odd_time
  FROM listens l
),
files AS (
  SELECT source_key, header IS NOT NULL AND coalesce(len(list_filter(['user_id', 'track_id', 'listen_time'],
           lambda c: NOT list_contains(list_transform(string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
                                                 lambda n: regexp_replace(n, '^"(.*)"$', '\1')), c))) = 0, false) AS validated
  FROM landing_files
),
repeats AS (
  SELECT source_key, count(*) AS different FROM (SELECT DISTINCT * FROM listens) GROUP BY source_key
)
SELECT f.source_key, any_value(f.validated) AS validated, count(c.source_key) AS lines,
       count(*) FILTER (no_user) AS missing_user, count(*) FILTER (odd_user) AS unknown_user,
       count(*) FILTER (no_track) AS missing_track, count(*) FILTER (odd_track) AS unknown_track,
       count(*) FILTER (no_time) AS missing_time, count(*) FILTER (odd_time) AS unreadable_time,
       count(*) FILTER (NOT (no_user OR odd_user OR no_track OR odd_track OR no_time OR odd_time)) AS clean_lines,
       count(c.source_key) - coalesce(any_value(r.different), 0) AS repeated_lines
FROM files f LEFT JOIN checked c ON f.source_key = c.source_key LEFT JOIN repeats r ON f.source_key = r.source_key
GROUP BY f.source_key
