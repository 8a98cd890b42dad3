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
       count(magnitude) AS mag_count,
       round_even(sum(magnitude::DECIMAL(18,6))::DOUBLE / count(magnitude) * 100, 0) / 100 AS mag_mean,
       round_even(max(magnitude) * 100, 0) / 100 AS mag_max,
       round_even(sum(depth::DECIMAL(18,6))::DOUBLE / count(depth) * 100, 0) / 100 AS depth_mean,
       round_even(max(depth) * 100, 0) / 100 AS depth_max,
       round_even(sum(latitude::DECIMAL(18,6))::DOUBLE / count(latitude) * 100, 0) / 100 AS lat_mean,
       round_even(sum(longitude::DECIMAL(18,6))::DOUBLE / count(longitude) * 100, 0) / 100 AS lon_mean
FROM c
WHERE region IS NOT NULL
GROUP BY region
