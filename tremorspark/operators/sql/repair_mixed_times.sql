WITH t AS (SELECT time, replace(regexp_replace(time, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '.Z', 'Z') AS _ts FROM messy_reports),
p AS (SELECT time, coalesce(
            CASE WHEN regexp_full_match(_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 WHEN regexp_full_match(_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(_ts AS TIMESTAMP) END,
            try_strptime(_ts, '%b %d, %Y, %H:%M:%S'),
            try_strptime(_ts, '%m/%d/%Y %H:%M:%S'),
            try_strptime(_ts, '%d/%m/%Y %H:%M:%S'),
            try_strptime(_ts, '%Y-%m-%d %I:%M %p')) AS _parsed FROM t)
SELECT time,
       date_trunc('millisecond', _parsed) AS parsed_time,
       strftime(_parsed, '%B') AS month
FROM p
