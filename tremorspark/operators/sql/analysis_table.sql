SELECT time AS "Datetime", month AS "Month", id AS "Id", source AS "Source", lower(category) AS "Category",
       latitude AS "Latitude", longitude AS "Longitude", nullif(depth, 'nan'::DOUBLE) AS "Depth",
       nullif(magnitude, 'nan'::DOUBLE) AS "Magnitude", region AS "Region", dist_to_Tokyo AS "Dist_To_Tokyo"
FROM quake_catalog
