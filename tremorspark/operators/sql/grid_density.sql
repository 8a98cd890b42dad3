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
SELECT round_even(latitude * 10, 0) / 10 AS lat,
       round_even(longitude * 10, 0) / 10 AS lon,
       count(*) AS quake_count
FROM c
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2
