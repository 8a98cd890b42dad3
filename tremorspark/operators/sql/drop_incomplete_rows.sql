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
WHERE id IS NOT NULL AND source IS NOT NULL AND time IS NOT NULL AND month IS NOT NULL
  AND category IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND depth IS NOT NULL AND magnitude IS NOT NULL AND region IS NOT NULL
  AND dist_to_Tokyo IS NOT NULL
