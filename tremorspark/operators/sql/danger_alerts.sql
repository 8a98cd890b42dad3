SELECT id, fetched_at AS alerted_at,
       try_strptime(time, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS time,
       latitude, longitude, depth, mag, place
FROM usgs_feed
WHERE type = 'earthquake' AND mag >= 5 AND NOT isnan(mag) AND depth <= 70
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, updated) = 1
