WITH c AS (
    SELECT id, source, time, month, category,
           nullif(latitude, 'nan'::DOUBLE) AS latitude,
           nullif(longitude, 'nan'::DOUBLE) AS longitude,
           nullif(depth, 'nan'::DOUBLE) AS depth,
           nullif(magnitude, 'nan'::DOUBLE) AS magnitude,
           region,
           nullif(dist_to_Tokyo, 'nan'::DOUBLE) AS dist_to_Tokyo
    FROM quake_catalog
),
s AS (
    SELECT source,
           sum(magnitude::DECIMAL(18,6))::DOUBLE / count(magnitude) AS mean,
           var_pop(magnitude) AS variance,
           stddev_pop(magnitude) AS std
    FROM c
    WHERE magnitude IS NOT NULL
    GROUP BY source
)
SELECT source, 'mean' AS statistic, round_even(mean * 100, 0) / 100 AS magnitude FROM s
UNION ALL
SELECT source, 'variance', round_even(variance * 100, 0) / 100 FROM s
UNION ALL
SELECT source, 'std', round_even(std * 100, 0) / 100 FROM s
