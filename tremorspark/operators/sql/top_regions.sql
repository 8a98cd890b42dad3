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
SELECT region,
       count(*) AS num_quakes,
       sum(magnitude::DECIMAL(18,6))::DOUBLE / count(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude,
       sum(depth::DECIMAL(18,6))::DOUBLE / count(depth) AS avg_depth,
       max(depth) AS max_depth
FROM c
WHERE region IS NOT NULL
GROUP BY region
ORDER BY num_quakes DESC, region
LIMIT 20
