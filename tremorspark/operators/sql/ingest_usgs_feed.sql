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
       status, locationSource, magSource, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM usgs_feed
