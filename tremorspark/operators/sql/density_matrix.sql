WITH c AS (
    SELECT id, source, time, month, category,
           nullif(latitude, 'nan'::DOUBLE) AS latitude,
           nullif(longitude, 'nan'::DOUBLE) AS longitude,
           nullif(depth, 'nan'::DOUBLE) AS depth,
           nullif(magnitude, 'nan'::DOUBLE) AS magnitude,
           region,
           nullif(dist_to_Tokyo, 'nan'::DOUBLE) AS dist_to_Tokyo
    FROM quake_catalog
),
z AS (
    SELECT CASE
               WHEN latitude < 28.8 THEN 'Lat 1 (24–28.8°N)'
               WHEN latitude < 33.6 THEN 'Lat 2 (28.8–33.6°N)'
               WHEN latitude < 38.4 THEN 'Lat 3 (33.6–38.4°N)'
               ELSE 'Lat 4 (38.4–43.1°N)'
           END AS lat_range,
           CASE WHEN longitude < 128.5 THEN 1 WHEN longitude < 134 THEN 2
                WHEN longitude < 139.5 THEN 3 ELSE 4 END AS lon_zone
    FROM c
    WHERE latitude BETWEEN 24 AND 43.1 AND longitude BETWEEN 123 AND 145
),
labels AS (
    SELECT * FROM (VALUES ('Lat 1 (24–28.8°N)'), ('Lat 2 (28.8–33.6°N)'),
                          ('Lat 3 (33.6–38.4°N)'), ('Lat 4 (38.4–43.1°N)')) t(lat_range)
)
SELECT labels.lat_range,
       count(*) FILTER (WHERE lon_zone = 1) AS lon_1,
       count(*) FILTER (WHERE lon_zone = 2) AS lon_2,
       count(*) FILTER (WHERE lon_zone = 3) AS lon_3,
       count(*) FILTER (WHERE lon_zone = 4) AS lon_4
FROM labels LEFT JOIN z ON z.lat_range = labels.lat_range
GROUP BY labels.lat_range
ORDER BY 1
