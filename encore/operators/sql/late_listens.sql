WITH typed AS (
  SELECT source_key,
         date_trunc('day',
           CASE WHEN regexp_full_match(trim(listen_time),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?')
                THEN try_cast(replace(regexp_replace(trim(listen_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS day
  FROM listens
),
per_day AS (
  SELECT source_key, day, CAST(count(*) AS BIGINT) AS listens FROM typed WHERE day IS NOT NULL GROUP BY 1, 2
),
landed AS (
  SELECT source_key, CAST(date_trunc('day', landed_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS landed_day FROM landing_files
)
SELECT p.source_key, l.landed_day, p.day, CAST(date_diff('day', p.day, l.landed_day) AS INTEGER) AS days_late, p.listens
FROM per_day p JOIN landed l ON p.source_key = l.source_key
WHERE p.day < l.landed_day
