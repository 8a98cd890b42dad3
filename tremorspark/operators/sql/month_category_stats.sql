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
SELECT month, category,
       count(magnitude) AS quake_count,
       round_even(sum(magnitude::DECIMAL(18,6))::DOUBLE / count(magnitude) * 100, 0) / 100 AS avg_magnitude,
       round_even(sum(depth::DECIMAL(18,6))::DOUBLE / count(depth) * 100, 0) / 100 AS avg_depth
FROM c
WHERE month IS NOT NULL AND category IS NOT NULL
GROUP BY month, category
