WITH p AS (
WITH c AS (
    SELECT id, source, time,
           nullif(latitude, 'nan'::DOUBLE) AS latitude,
           nullif(longitude, 'nan'::DOUBLE) AS longitude
    FROM quake_catalog
    WHERE time IS NOT NULL
),
p AS (
    SELECT a.id AS id_a, b.id AS id_b, a.source AS source_a, b.source AS source_b,
           abs(epoch(b.time) - epoch(a.time))::BIGINT AS time_diff_s,
           6371 * (2 * asin(sqrt(
               sin((radians(b.latitude) - radians(a.latitude)) / 2)
             * sin((radians(b.latitude) - radians(a.latitude)) / 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * (sin((radians(b.longitude) - radians(a.longitude)) / 2)
              * sin((radians(b.longitude) - radians(a.longitude)) / 2))))) AS d
    FROM c a
    JOIN c b
      ON a.id < b.id
     AND b.time BETWEEN a.time - INTERVAL 60 SECOND AND a.time + INTERVAL 60 SECOND
     AND abs(b.latitude - a.latitude) <= 1
    WHERE lower(strip_accents(a.source)) <> lower(strip_accents(b.source))
      AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
      AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
)
SELECT id_a, id_b, source_a, source_b, time_diff_s, round_even(d * 100, 0) / 100 AS distance_km
FROM p
WHERE d <= 100
),
r AS (
    SELECT id, upper(source) AS source, nullif(magnitude, 'nan'::DOUBLE) AS m, nullif(depth, 'nan'::DOUBLE) AS d
    FROM quake_catalog
    WHERE source IS NOT NULL
),
both_ways AS (
    SELECT id_a AS own, id_b AS other, time_diff_s, distance_km FROM p
    UNION ALL
    SELECT id_b, id_a, time_diff_s, distance_km FROM p
),
shared AS (
    SELECT x.source, y.source AS other_source, count(DISTINCT own) AS matched, count(*) AS pairs,
           avg(x.m) FILTER (y.m IS NOT NULL) AS magnitude, avg(y.m) FILTER (x.m IS NOT NULL) AS other_magnitude,
           avg(x.d) FILTER (y.d IS NOT NULL) AS depth, avg(y.d) FILTER (x.d IS NOT NULL) AS other_depth,
           avg(distance_km) AS distance_km, avg(time_diff_s) AS time_diff_s
    FROM both_ways JOIN r x ON x.id = own JOIN r y ON y.id = other
    GROUP BY ALL
),
n AS (SELECT source, count(*) AS reports FROM r GROUP BY ALL)
SELECT a.source, b.source AS other_source, a.reports, coalesce(matched, 0) AS matched,
       coalesce(matched, 0) / a.reports AS matched_share, coalesce(pairs, 0) AS pairs,
       magnitude, other_magnitude, depth, other_depth, distance_km, time_diff_s
FROM n a JOIN n b ON a.source <> b.source
LEFT JOIN shared s ON s.source = a.source AND s.other_source = b.source
