SELECT id, latitude, longitude,
       round_even(6371 * (2 * asin(sqrt(sin((radians(35.6895) - radians(latitude)) / 2) * sin((radians(35.6895) - radians(latitude)) / 2)
           + cos(radians(latitude)) * cos(radians(35.6895)) * (sin((radians(139.6917) - radians(longitude)) / 2) * sin((radians(139.6917) - radians(longitude)) / 2))))) * 100, 0) / 100 AS dist_km
FROM usgs_feed
