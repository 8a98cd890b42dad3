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
ranked AS (
    SELECT row_number() OVER (ORDER BY magnitude DESC, depth, id)::INTEGER AS rank,
           time, region, magnitude, depth, source, dist_to_Tokyo
    FROM c
    WHERE magnitude >= 5 AND depth <= 70
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY rank
