WITH c AS (
    SELECT nullif(magnitude, 'nan'::DOUBLE) AS magnitude,
           nullif(depth, 'nan'::DOUBLE) AS depth,
           nullif(dist_to_Tokyo, 'nan'::DOUBLE) AS dist_to_Tokyo
    FROM quake_catalog
)
SELECT
    (floor(dist_to_Tokyo / 50) * 50)::DOUBLE AS distance_range,
    count(*) AS quake_count,
    round_even(sum(magnitude::DECIMAL(18,6))::DOUBLE / count(magnitude) * 100, 0) / 100 AS avg_magnitude,
    round_even(sum(depth::DECIMAL(18,6))::DOUBLE / count(depth) * 10, 0) / 10 AS avg_depth
FROM c
WHERE dist_to_Tokyo IS NOT NULL
GROUP BY 1
ORDER BY 1
