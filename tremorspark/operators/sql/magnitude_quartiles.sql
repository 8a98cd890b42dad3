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
SELECT source, 0.25::DOUBLE AS percentile,
       round_even(quantile_cont(magnitude, 0.25) * 100, 0) / 100 AS magnitude
FROM c WHERE magnitude IS NOT NULL GROUP BY source
UNION ALL
SELECT source, 0.5::DOUBLE, round_even(quantile_cont(magnitude, 0.5) * 100, 0) / 100
FROM c WHERE magnitude IS NOT NULL GROUP BY source
UNION ALL
SELECT source, 0.75::DOUBLE, round_even(quantile_cont(magnitude, 0.75) * 100, 0) / 100
FROM c WHERE magnitude IS NOT NULL GROUP BY source
