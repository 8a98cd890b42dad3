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
SELECT *
FROM c
WHERE time >= TIMESTAMP '2025-01-01 00:00:00' AND time < TIMESTAMP '2025-07-01 00:00:00'
  AND latitude BETWEEN 24 AND 46
  AND longitude BETWEEN 123 AND 146
  AND magnitude >= 4.5
