WITH ordered AS (
  SELECT message_id, body,
         CAST((row_number() OVER (ORDER BY sent_at, message_id) - 1) // 3 AS INTEGER) AS poll
  FROM notifications
),
valid AS (
  SELECT message_id, body, poll FROM ordered
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
),
indexed AS (
  SELECT message_id, body, poll, unnest(range(CAST(json_array_length(json_extract(body, '$.Records')) AS BIGINT))) AS i
  FROM valid
)
SELECT poll, message_id, CAST(i AS INTEGER) AS record_index,
       json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
       json_extract_string(body, '$.Records[' || i || '].s3.object.key') AS key
FROM indexed
