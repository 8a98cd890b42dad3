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
SELECT time::DATE AS day,
       count(*) AS total_quakes,
       round_even(sum(magnitude::DECIMAL(18,6))::DOUBLE / count(magnitude) * 100, 0) / 100 AS avg_magnitude
FROM c
WHERE magnitude IS NOT NULL
GROUP BY 1
ORDER BY 1
