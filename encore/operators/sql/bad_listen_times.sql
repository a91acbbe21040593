SELECT source_key, user_id, track_id, listen_time,
       CASE WHEN listen_time IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM listens
WHERE NOT coalesce(regexp_full_match(trim(listen_time),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?')
      AND try_cast(replace(regexp_replace(trim(listen_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
