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
z AS (
    SELECT CASE
               WHEN depth < 70 THEN 'Shallow (0–70 km)'
               WHEN depth < 300 THEN 'Intermediate (70–300 km)'
               WHEN depth <= 700 THEN 'Deep (300–700 km)'
               ELSE 'Out of range'
           END AS depth_zone,
           magnitude AS x
    FROM c
    WHERE depth IS NOT NULL AND magnitude IS NOT NULL
),
q AS (
    SELECT depth_zone,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM z GROUP BY depth_zone
)
SELECT q.depth_zone, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM z JOIN q ON z.depth_zone = q.depth_zone
GROUP BY q.depth_zone, q1, median, q3
