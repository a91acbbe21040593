WITH named AS (
  SELECT source_key, header,
         list_transform(string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
                        lambda n: regexp_replace(n, '^"(.*)"$', '\1')) AS names
  FROM landing_files
),
checked AS (
  SELECT source_key, header,
         CASE WHEN header IS NOT NULL
              THEN list_filter(['user_id', 'track_id', 'listen_time'], lambda c: NOT list_contains(names, c)) END
           AS missing_columns
  FROM named
),
files AS (SELECT source_key, coalesce(len(missing_columns) = 0, false) AS validated, missing_columns FROM checked),
valid AS (
  SELECT message_id, body FROM notifications
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
),
indexed AS (
  SELECT message_id, body, unnest(range(CAST(json_array_length(json_extract(body, '$.Records')) AS BIGINT))) AS i
  FROM valid
),
records AS (
SELECT message_id, CAST(i AS INTEGER) AS record_index,
       json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
       json_extract_string(body, '$.Records[' || i || '].s3.object.key') AS key
FROM indexed
)
SELECT r.message_id, r.record_index, r.bucket, r.key, coalesce(f.validated, false) AS validated,
       CASE WHEN f.validated IS NOT NULL THEN f.missing_columns END AS missing_columns
FROM records r
LEFT JOIN landing_files lf ON r.bucket = lf.bucket AND r.key = lf.source_key
LEFT JOIN files f ON lf.source_key = f.source_key
