WITH s AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE source IS NULL) AS source_not_null,
           count(*) FILTER (WHERE time IS NULL) AS time_not_null,
           count(*) FILTER (WHERE latitude IS NULL) AS latitude_not_null,
           count(*) FILTER (WHERE longitude IS NULL) AS longitude_not_null,
           count(*) FILTER (WHERE length(source) > 20) AS source_length,
           count(*) FILTER (WHERE length(region) > 100) AS region_length,
           count(DISTINCT id) AS ids
    FROM quake_catalog
),
k AS (
    SELECT count(*) AS keys
    FROM (SELECT DISTINCT lower(strip_accents(source)), time, latitude, longitude FROM quake_catalog)
)
SELECT 'source_not_null' AS rule, source_not_null AS violations FROM s
UNION ALL SELECT 'time_not_null', time_not_null FROM s
UNION ALL SELECT 'latitude_not_null', latitude_not_null FROM s
UNION ALL SELECT 'longitude_not_null', longitude_not_null FROM s
UNION ALL SELECT 'source_length', source_length FROM s
UNION ALL SELECT 'region_length', region_length FROM s
UNION ALL SELECT 'id_unique', n - ids FROM s
UNION ALL SELECT 'natural_key_unique', n - keys FROM s, k
