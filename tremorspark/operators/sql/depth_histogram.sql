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
v AS (SELECT depth AS x FROM c WHERE depth IS NOT NULL),
b AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v
),
w AS (SELECT lo, hi, (hi - lo) / 30 AS w FROM b WHERE lo IS NOT NULL),
bins AS (SELECT range::INTEGER AS bin FROM range(30)),
assigned AS (
    SELECT (SELECT count(*) FROM range(1, 30) k WHERE v.x >= w.lo + k.range * w.w)::INTEGER AS bin
    FROM v, w
)
SELECT bins.bin,
       w.lo + bins.bin * w.w AS bin_lo,
       CASE WHEN bins.bin = 29 THEN w.hi ELSE w.lo + (bins.bin + 1) * w.w END AS bin_hi,
       count(assigned.bin) AS quake_count
FROM w CROSS JOIN bins LEFT JOIN assigned ON assigned.bin = bins.bin
GROUP BY ALL
ORDER BY 1
