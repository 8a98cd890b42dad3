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
