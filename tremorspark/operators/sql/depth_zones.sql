WITH c AS (
    SELECT id, source, time, month, category,
           nullif(latitude, 'nan'::DOUBLE) AS latitude,
           nullif(longitude, 'nan'::DOUBLE) AS longitude,
           nullif(depth, 'nan'::DOUBLE) AS depth,
           nullif(magnitude, 'nan'::DOUBLE) AS magnitude,
           region,
           nullif(dist_to_Tokyo, 'nan'::DOUBLE) AS dist_to_Tokyo
    FROM quake_catalog
)
SELECT CASE
           WHEN depth < 70 THEN 'Shallow (0–70 km)'
           WHEN depth < 300 THEN 'Intermediate (70–300 km)'
           WHEN depth <= 700 THEN 'Deep (300–700 km)'
           ELSE 'Out of range'
       END AS depth_zone,
       magnitude
FROM c
WHERE depth IS NOT NULL AND magnitude IS NOT NULL
