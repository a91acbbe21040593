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
)
SELECT source_key, coalesce(len(missing_columns) = 0, false) AS validated, missing_columns FROM checked
