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
v AS (SELECT source, magnitude AS x FROM c WHERE magnitude IS NOT NULL),
b AS (
    SELECT source,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v GROUP BY source
),
w AS (SELECT source, lo, hi, (hi - lo) / 15 AS w FROM b),
bins AS (SELECT range::INTEGER AS bin FROM range(15)),
assigned AS (
    SELECT v.source,
           (SELECT count(*) FROM range(1, 15) k WHERE v.x >= w.lo + k.range * w.w)::INTEGER AS bin
    FROM v JOIN w ON v.source IS NOT DISTINCT FROM w.source
)
SELECT w.source, bins.bin,
       w.lo + bins.bin * w.w AS bin_lo,
       CASE WHEN bins.bin = 14 THEN w.hi ELSE w.lo + (bins.bin + 1) * w.w END AS bin_hi,
       count(assigned.bin) AS quake_count
FROM w CROSS JOIN bins
LEFT JOIN assigned ON assigned.source IS NOT DISTINCT FROM w.source AND assigned.bin = bins.bin
GROUP BY ALL
ORDER BY 1, 2
