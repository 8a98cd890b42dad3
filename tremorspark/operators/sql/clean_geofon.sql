WITH t AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(Magnitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(Magnitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Magnitude,
           Region AS Place,
           try_strptime(DateTime_UTC, '%Y-%m-%d %H:%M:%S') AS DateTime_UTC,
           CASE WHEN regexp_full_match(regexp_replace(Depth_km, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(Depth_km, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Depth_km,
           CASE WHEN regexp_full_match(regexp_replace(Latitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(Latitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Latitude,
           CASE WHEN regexp_full_match(regexp_replace(Longitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_replace(Longitude, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Longitude,
           Event_ID
    FROM geofon_listing
),
k AS (SELECT * FROM t WHERE DateTime_UTC IS NOT NULL AND Magnitude IS NOT NULL AND Place IS NOT NULL),
m AS (SELECT quantile_cont(Depth_km, 0.5) AS med FROM k)
SELECT Magnitude, Place, DateTime_UTC,
       coalesce(Depth_km, med) AS Depth_km,
       Latitude, Longitude,
       round_even(6371 * (2 * asin(sqrt(sin((radians(35.6764) - radians(Latitude)) / 2) * sin((radians(35.6764) - radians(Latitude)) / 2)
           + cos(radians(Latitude)) * cos(radians(35.6764)) * (sin((radians(139.6500) - radians(Longitude)) / 2) * sin((radians(139.6500) - radians(Longitude)) / 2))))) * 100, 0) / 100 AS Dist_to_Tokyo_km,
       Event_ID,
       strftime(DateTime_UTC, '%B') AS Month,
       CASE WHEN Magnitude < 4 THEN 'Weak' WHEN Magnitude < 6 THEN 'Moderate' ELSE 'Strong' END AS Category,
       regexp_replace(split_part(Place, ',', 1), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS Region,
       'GEOFON' AS Data_source
FROM k, m
