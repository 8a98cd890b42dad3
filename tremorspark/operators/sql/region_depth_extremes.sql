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
SELECT arg_min(region, id) AS region,
       min(depth) AS min_depth,
       max(depth) AS max_depth
FROM c
WHERE depth IS NOT NULL
GROUP BY lower(strip_accents(region))
ORDER BY max_depth DESC
