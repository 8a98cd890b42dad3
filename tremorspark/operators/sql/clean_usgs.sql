WITH t AS (
    SELECT CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
           CASE WHEN regexp_matches(time, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                THEN try_cast(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ELSE try_cast(time AS TIMESTAMP) END END AS time,
           latitude, longitude, depth, mag, magType, nst, gap, dmin, rms, net, id,
           CASE WHEN regexp_full_match(updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
           CASE WHEN regexp_matches(updated, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                THEN try_cast(updated AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ELSE try_cast(updated AS TIMESTAMP) END END AS updated,
           place, type, horizontalError, depthError, magError, magNst,
           split_part(place, ',', 1) AS _head
    FROM usgs_feed
),
u AS (
    SELECT *,
           CASE WHEN regexp_replace(_head, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(_head, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[\s\p{Z}]+') END AS _toks
    FROM t
)
SELECT time, latitude, longitude, depth, mag, magType, nst, gap, dmin, rms, net, id,
       updated, place, type, horizontalError, depthError, magError, magNst,
       strftime(time, '%B') AS Month,
       CASE WHEN mag IS NULL THEN NULL WHEN mag < 4 THEN 'Weak' WHEN mag <= 6 THEN 'Moderate'
            ELSE 'Strong' END AS Category,
       CASE WHEN list_contains(_toks, 'of') THEN array_to_string(_toks[5:], ' ') ELSE _head END AS region,
       'USGS' AS source,
       round_even(6371 * (2 * asin(sqrt(sin((radians(35.6895) - radians(latitude)) / 2) * sin((radians(35.6895) - radians(latitude)) / 2)
           + cos(radians(latitude)) * cos(radians(35.6895)) * (sin((radians(139.6917) - radians(longitude)) / 2) * sin((radians(139.6917) - radians(longitude)) / 2))))) * 100, 0) / 100 AS dist_to_tokyo_km
FROM u
