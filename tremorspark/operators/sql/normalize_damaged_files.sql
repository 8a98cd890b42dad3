WITH t AS (
    SELECT file_path, line_no, landed_at,
           coalesce(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('source', 'Data_source', 'data_source', 'Source') AND cells[i] <> '')[1]], CASE WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'usgs') THEN 'USGS' WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'geofon') THEN 'GEOFON'
                WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'emsc') THEN 'EMSC'
                WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'api') OR contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'dataset') THEN 'API' ELSE 'UNKNOWN' END) AS source,
           regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Datetime', 'date_time_UTC', 'DateTime_UTC', 'time_utc', 'time') AND cells[i] <> '')[1]], '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s,
           cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Month', 'month') AND cells[i] <> '')[1]] AS month,
           cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Category', 'category') AND cells[i] <> '')[1]] AS category,
           CASE WHEN regexp_full_match(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Latitude', 'latitude_deg', 'lat', 'latitude') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Latitude', 'latitude_deg', 'lat', 'latitude') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g') AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Longitude', 'longitude_deg', 'lon', 'longitude') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Longitude', 'longitude_deg', 'lon', 'longitude') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g') AS DOUBLE) END AS longitude,
           CASE WHEN regexp_full_match(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Depth', 'depth_km', 'Depth_km', 'depth') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Depth', 'depth_km', 'Depth_km', 'depth') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g') AS DOUBLE) END AS depth,
           CASE WHEN regexp_full_match(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Magnitude', 'magnitude_value', 'mag', 'magnitude') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Magnitude', 'magnitude_value', 'mag', 'magnitude') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g') AS DOUBLE) END AS magnitude,
           cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Region', 'region') AND cells[i] <> '')[1]] AS region,
           CASE WHEN regexp_full_match(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('dist_to_tokyo_km', 'dist_to_Tokyo_km', 'Dist_to_Tokyo_km', 'dist_to_Tokyo') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('dist_to_tokyo_km', 'dist_to_Tokyo_km', 'Dist_to_Tokyo_km', 'dist_to_Tokyo') AND cells[i] <> '')[1]], '[^0-9.\-]', '', 'g') AS DOUBLE) END AS dist_to_Tokyo
    FROM landed_rows
),
p AS (SELECT *, coalesce(CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(s AS TIMESTAMP) END,
                try_strptime(s, '%m/%d/%Y %H:%M:%S')) AS first_pass FROM t),
r AS (
    SELECT *,
           avg(CASE WHEN first_pass IS NULL THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY file_path) AS fail_rate,
           count(month) OVER (PARTITION BY file_path) AS months
    FROM p
),
n AS (
    SELECT file_path, line_no, landed_at, source, month, months, category, latitude, longitude,
           depth, magnitude, region, dist_to_Tokyo,
           CASE WHEN fail_rate > 0.5 THEN coalesce(try_strptime(s, '%d/%m/%Y %H:%M:%S'), CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(s AS TIMESTAMP) END,
                try_strptime(s, '%m/%d/%Y %H:%M:%S')) ELSE first_pass END AS parsed_time
    FROM r
),
v AS (
    SELECT * FROM n
    WHERE parsed_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path, source, parsed_time, latitude, longitude
                               ORDER BY line_no, landed_at) = 1
)
SELECT source,
       date_trunc('second', parsed_time + INTERVAL 500 MILLISECOND) AS time,
       CASE WHEN months = 0 THEN strftime(parsed_time, '%B') ELSE month END AS month,
       category, latitude, longitude, depth, magnitude, region, dist_to_Tokyo
FROM v
