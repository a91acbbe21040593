SELECT track_id, CAST(count(*) AS BIGINT) AS listens, CAST(count(DISTINCT source_key) AS BIGINT) AS files
FROM listens
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM songs WHERE track_id IS NOT NULL)
GROUP BY track_id
