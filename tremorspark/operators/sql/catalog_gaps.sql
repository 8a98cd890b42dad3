WITH s AS (SELECT DISTINCT upper(source) AS source FROM quake_catalog WHERE source IS NOT NULL),
c AS (
    SELECT time::DATE AS day, round_even(latitude * 10, 0) / 10 AS lat, round_even(longitude * 10, 0) / 10 AS lon,
           upper(source) AS source, count(*) AS report_count
    FROM quake_catalog
    WHERE time IS NOT NULL AND source IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    GROUP BY ALL
)
SELECT c.day, c.lat, c.lon, c.source, s.source AS missing_source, c.report_count
FROM c CROSS JOIN s
WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.day = c.day AND o.lat = c.lat AND o.lon = c.lon AND o.source = s.source)
