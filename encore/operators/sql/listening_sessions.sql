WITH played AS (
  SELECT user_id, track_id,
         CASE WHEN regexp_full_match(trim(listen_time),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?')
              THEN try_cast(replace(regexp_replace(trim(listen_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP)
         END AS heard_at
  FROM listens WHERE user_id IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY heard_at) AS k FROM played WHERE heard_at IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN heard_at - lag(heard_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM ordered WINDOW w AS (PARTITION BY user_id ORDER BY k)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, min(heard_at) AS session_start, max(heard_at) AS session_end,
       CAST(count(*) AS BIGINT) AS listens, CAST(count(DISTINCT track_id) AS BIGINT) AS tracks
FROM numbered GROUP BY user_id, n
