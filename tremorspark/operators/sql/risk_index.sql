WITH c AS (
    SELECT id, region,
           nullif(latitude, 'nan'::DOUBLE) AS latitude,
           nullif(longitude, 'nan'::DOUBLE) AS longitude,
           nullif(depth, 'nan'::DOUBLE) AS depth,
           nullif(magnitude, 'nan'::DOUBLE) AS magnitude,
           nullif(dist_to_Tokyo, 'nan'::DOUBLE) AS dist_to_Tokyo
    FROM quake_catalog
),
p AS (
    SELECT *,
           coalesce(dist_to_Tokyo,
                    6371 * (2 * asin(sqrt(
                        sin((radians(35.6764) - radians(latitude)) / 2) * sin((radians(35.6764) - radians(latitude)) / 2)
                      + cos(radians(latitude)) * cos(radians(35.6764))
                      * (sin((radians(139.65) - radians(longitude)) / 2) * sin((radians(139.65) - radians(longitude)) / 2)))))) AS epi
    FROM c
    WHERE magnitude IS NOT NULL
      AND coalesce(latitude BETWEEN 20 AND 50, true)
      AND coalesce(longitude BETWEEN 120 AND 155, true)
      AND coalesce(depth BETWEEN 0 AND 700, true)
      AND coalesce(magnitude BETWEEN 0 AND 10, true)
),
w AS (
    SELECT *,
           sqrt(epi * epi + pow(coalesce(greatest(depth, 0.0), 0.0), 2)) AS hypo
    FROM p
),
g AS (
    SELECT arg_min(region, id) AS region,
           count(*) AS reports,
           count(*) FILTER (WHERE magnitude >= 5) AS strong_reports,
           max(magnitude) AS max_magnitude,
           min(hypo) AS near,
           sum(pow(10.0, (magnitude - 5.0) / 2) / (1 + hypo / 100.0)) AS score
    FROM w
    GROUP BY lower(strip_accents(region))
)
SELECT row_number() OVER (ORDER BY score DESC, region ASC NULLS LAST)::INTEGER AS rank,
       region, reports, strong_reports, max_magnitude,
       round_even(near * 100, 0) / 100 AS nearest_km,
       round_even(100.0 * score / max(score) OVER () * 100, 0) / 100 AS risk_score
FROM g
ORDER BY rank
