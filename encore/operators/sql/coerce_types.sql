SELECT source_key, user_id, track_id,
       CASE WHEN regexp_full_match(trim(listen_time),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?')
            THEN try_cast(replace(regexp_replace(trim(listen_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP)
       END AS listen_time,
       device
FROM listens
