WITH d AS (SELECT DISTINCT * FROM emsc_listing),
k AS (SELECT * FROM d WHERE contains(region, 'JAPAN')),
t AS (
    SELECT try_strptime(date_time_UTC, '%Y-%m-%d %H:%M:%S') AS date_time_UTC,
           CASE WHEN regexp_full_match(regexp_replace(latitude_deg, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(latitude_deg, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS latitude_deg,
           CASE WHEN regexp_full_match(regexp_replace(longitude_deg, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(longitude_deg, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS longitude_deg,
           CASE WHEN regexp_full_match(regexp_replace(depth_km, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(depth_km, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS depth_km,
           CASE WHEN regexp_full_match(regexp_replace(magnitude_value, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(magnitude_value, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS magnitude_value,
           magnitude_type,
           region AS place
    FROM k
)
SELECT date_time_UTC,
       strftime(date_time_UTC, '%B') AS Month,
       latitude_deg, longitude_deg,
       round_even(6371 * (2 * asin(sqrt(sin((radians(35.6764) - radians(latitude_deg)) / 2) * sin((radians(35.6764) - radians(latitude_deg)) / 2)
           + cos(radians(latitude_deg)) * cos(radians(35.6764)) * (sin((radians(139.6500) - radians(longitude_deg)) / 2) * sin((radians(139.6500) - radians(longitude_deg)) / 2))))) * 100, 0) / 100 AS dist_to_Tokyo_km,
       depth_km, magnitude_value, magnitude_type,
       CASE WHEN magnitude_value IS NULL THEN 'strong' WHEN magnitude_value < 4 THEN 'weak'
            WHEN magnitude_value <= 6 THEN 'moderate' ELSE 'strong' END AS Category,
       place,
       split_part(place, ',', 1) AS region,
       'EMSC' AS data_source
FROM t
