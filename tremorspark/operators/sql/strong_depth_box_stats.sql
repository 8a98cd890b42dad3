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
    SELECT source AS g, depth AS x FROM c WHERE magnitude >= 5 AND depth IS NOT NULL
    UNION ALL
    SELECT '(all)' AS g, depth AS x FROM c WHERE magnitude >= 5 AND depth IS NOT NULL
),
q AS (
    SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM z GROUP BY g
)
SELECT CASE WHEN q.g = '(all)' THEN NULL ELSE q.g END AS source, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM z JOIN q ON z.g = q.g
GROUP BY q.g, q1, median, q3
