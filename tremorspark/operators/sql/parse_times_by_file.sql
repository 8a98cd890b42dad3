WITH t AS (
    SELECT file_path, line_no,
           regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Datetime', 'date_time_UTC', 'DateTime_UTC', 'time_utc', 'time') AND cells[i] IS NOT NULL)[1]], '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM landed_rows
),
p AS (SELECT *, coalesce(CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(s AS TIMESTAMP) END,
                try_strptime(s, '%m/%d/%Y %H:%M:%S')) AS first_pass FROM t),
r AS (SELECT *, avg(CASE WHEN first_pass IS NULL THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY file_path) AS fail_rate FROM p)
SELECT file_path, line_no,
       CASE WHEN fail_rate > 0.5 THEN coalesce(try_strptime(s, '%d/%m/%Y %H:%M:%S'), CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(s AS TIMESTAMP) END,
                try_strptime(s, '%m/%d/%Y %H:%M:%S')) ELSE first_pass END AS parsed_time
FROM r
