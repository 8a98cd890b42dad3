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
SELECT source,
       round_even(sum(depth::DECIMAL(18,6))::DOUBLE / count(depth) * 10, 0) / 10 AS avg_depth
FROM c
WHERE magnitude >= 5 AND depth IS NOT NULL
GROUP BY ROLLUP (source)
