WITH {enriched}
SELECT l.source_key,
       CASE WHEN a.source_key IS NOT NULL
            THEN 'processed/' || replace(l.source_key, '/', '_') || '20240625120000' END AS processed_key,
       CASE WHEN a.source_key IS NOT NULL
            THEN 'presentation/processed/' || replace(l.source_key, '/', '_') || '2024062512000020240625120000' END
         AS presentation_key,
       CASE WHEN a.source_key IS NOT NULL
            THEN 'presentation/processed/' || replace(l.source_key, '/', '_') || '2024062512000020240625120000/genre_stats' END
         AS genre_stats_key,
       CASE WHEN a.source_key IS NOT NULL
            THEN 'presentation/processed/' || replace(l.source_key, '/', '_') || '2024062512000020240625120000/top_songs_per_genre' END
         AS top_songs_key,
       'archived/' || l.source_key AS archive_key
FROM landing_files l LEFT JOIN accepted_files a ON l.source_key = a.source_key
