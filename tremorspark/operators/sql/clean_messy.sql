WITH src AS (SELECT DISTINCT time, latitude, longitude, depth, mag, place FROM messy_reports),
t AS (
    SELECT *,
           replace(replace(lower(regexp_replace(mag, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'point', '.'), ' ', '') AS _ms,
           lower(regexp_replace(depth, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS _dv,
           lower(regexp_replace(latitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS _la,
           lower(regexp_replace(longitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS _lo,
           replace(regexp_replace(time, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '.Z', 'Z') AS _ts
    FROM src
),
u AS (
    SELECT *,
           CASE WHEN regexp_full_match(_ms, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(_ms AS DOUBLE)
                 WHEN list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, 1, strpos(_ms, '.') - 1) END) IS NOT NULL
                  AND list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, strpos(_ms, '.') + 1) END) IS NOT NULL
                 THEN ((list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, 1, strpos(_ms, '.') - 1) END) - 1)::VARCHAR || '.' ||
                       (list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, strpos(_ms, '.') + 1) END) - 1)::VARCHAR)::DOUBLE
                 WHEN list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], _ms) IS NOT NULL THEN (list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], _ms) - 1)::DOUBLE
            END AS _magnitude,
           regexp_replace(_dv, '[^0-9.]', '', 'g') AS _dd
    FROM t
),
v AS (
    SELECT *, CASE WHEN regexp_full_match(_dd, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN try_cast(_dd AS DOUBLE) END AS _num FROM u
),
x AS (
    SELECT *, round_even(CASE WHEN _num <= 700 THEN
                CASE WHEN contains(_dv, 'km') OR contains(_dv, 'kilometer') THEN _num
                     WHEN contains(_dv, 'meter') THEN _num / 1000
                     WHEN contains(_dv, 'mile') THEN _num * 1.60934
                     ELSE _num END END * 100, 0) / 100 AS _depth_km,
           coalesce(
            CASE WHEN regexp_full_match(_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 WHEN regexp_full_match(_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(_ts AS TIMESTAMP) END,
            try_strptime(_ts, '%b %d, %Y, %H:%M:%S'),
            try_strptime(_ts, '%m/%d/%Y %H:%M:%S'),
            try_strptime(_ts, '%d/%m/%Y %H:%M:%S'),
            try_strptime(_ts, '%Y-%m-%d %I:%M %p')) AS _parsed
    FROM v
),
y AS (
    SELECT *,
           (CASE WHEN _la IS NULL OR _la IN ('', 'nan', 'none', 'unknown', 'n/a')
                   OR NOT regexp_full_match(_la, '[+-]?[0-9]+(\.[0-9]*)?') THEN 1
              WHEN try_cast(_la AS DOUBLE) < 0 THEN 1 ELSE 0 END
          + CASE WHEN _lo IS NULL OR _lo IN ('', 'nan', 'none', 'unknown', 'n/a')
                   OR NOT regexp_full_match(_lo, '[+-]?[0-9]+(\.[0-9]*)?') THEN 1
              WHEN try_cast(_lo AS DOUBLE) < 0 THEN 1 ELSE 0 END
          + CASE WHEN _magnitude IS NULL OR _magnitude < 0 THEN 1 ELSE 0 END
          + CASE WHEN _depth_km IS NULL OR _depth_km < 0 THEN 1 ELSE 0 END)::INTEGER AS _invalid
    FROM x
),
p AS (
    SELECT date_trunc('millisecond', _parsed) AS Datetime,
           CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(latitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Latitude,
           CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(longitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Longitude,
           _depth_km AS Depth,
           _magnitude AS Magnitude,
           place AS Place
    FROM y
    WHERE _invalid < 2
),
s AS (
    SELECT sum(Latitude::DECIMAL(18,6))::DOUBLE / count(Latitude) AS mlat,
           sum(Longitude::DECIMAL(18,6))::DOUBLE / count(Longitude) AS mlon,
           quantile_cont(Depth, 0.5) AS mdepth,
           quantile_cont(Magnitude, 0.5) AS mmag
    FROM p
),
f AS (
    SELECT Datetime,
           coalesce(Latitude, mlat) AS Latitude,
           coalesce(Longitude, mlon) AS Longitude,
           coalesce(Depth, mdepth) AS Depth,
           coalesce(Magnitude, mmag) AS Magnitude,
           Place,
           replace(replace(replace(Place, 'Prefecture', ''), 'region', ''), 'central', '') AS _s
    FROM p, s
),
g AS (
    SELECT *,
           regexp_replace(CASE WHEN strpos(_s, ',') > 0 AND contains(lower(regexp_replace(string_split(_s, ',')[-1], '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'japan') THEN array_to_string(string_split(_s, ',')[1:len(string_split(_s, ',')) - 1], ',') ELSE _s END, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS _k
    FROM f
)
SELECT Datetime,
       strftime(Datetime, '%B') AS Month,
       Latitude, Longitude,
       round_even(6371 * (2 * asin(sqrt(sin((radians(35.6764) - radians(Latitude)) / 2) * sin((radians(35.6764) - radians(Latitude)) / 2)
           + cos(radians(Latitude)) * cos(radians(35.6764)) * (sin((radians(139.6500) - radians(Longitude)) / 2) * sin((radians(139.6500) - radians(Longitude)) / 2))))) * 100, 0) / 100 AS dist_to_Tokyo_km,
       Depth, Magnitude, Place,
       CASE WHEN Magnitude < 4 THEN 'Weak' WHEN Magnitude <= 6 THEN 'Moderate' ELSE 'Strong' END AS Category,
       array_to_string(list_transform(range(1, length(_k) + 1), lambda i:
           CASE WHEN i = 1 OR NOT regexp_matches(substr(_k, i::BIGINT - 1, 1), '\p{L}')
                THEN upper(substr(_k, i, 1)) ELSE lower(substr(_k, i, 1)) END), '') AS Region,
       'DATASET' AS data_source
FROM g
