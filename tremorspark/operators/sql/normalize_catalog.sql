WITH t AS (
    SELECT file_path, line_no, landed_at,
           regexp_replace(cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Datetime', 'date_time_UTC', 'DateTime_UTC', 'time_utc', 'time') AND cells[i] <> '')[1]], '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s,
           cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('Data_source', 'data_source', 'Source', 'source') AND cells[i] <> '')[1]] AS source,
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
p AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(s AS TIMESTAMP) END AS parsed FROM t),
m AS (
    SELECT *,
           CASE WHEN count(month) OVER (PARTITION BY file_path) = 0 THEN strftime(parsed, '%B')
                ELSE month END AS month_filled,
           date_trunc('second', parsed + INTERVAL 500 MILLISECOND) AS rounded
    FROM p
),
v AS (SELECT * FROM m WHERE rounded IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT source, rounded AS time, month_filled AS month, category, latitude, longitude, depth,
       magnitude, region, dist_to_Tokyo
FROM v
QUALIFY row_number() OVER (PARTITION BY source, rounded, latitude, longitude
                           ORDER BY landed_at, file_path, line_no) = 1
