WITH r AS (
    SELECT id, updated AS raw, try_strptime(updated, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS updated,
           max(nullif(mag, 'nan'::DOUBLE)) AS mag
    FROM usgs_feed
    GROUP BY ALL
)
SELECT id, (row_number() OVER w)::INT AS revision, updated,
       lag(mag) OVER w AS mag_before, mag AS mag_after,
       row_number() OVER w = count(*) OVER (PARTITION BY id) AS latest
FROM r
WINDOW w AS (PARTITION BY id ORDER BY updated NULLS FIRST, raw NULLS FIRST)
