SELECT 'time' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(time) AS null_count FROM messy_reports
UNION ALL
SELECT 'latitude' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(latitude) AS null_count FROM messy_reports
UNION ALL
SELECT 'longitude' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(longitude) AS null_count FROM messy_reports
UNION ALL
SELECT 'depth' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(depth) AS null_count FROM messy_reports
UNION ALL
SELECT 'mag' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(mag) AS null_count FROM messy_reports
UNION ALL
SELECT 'place' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(place) AS null_count FROM messy_reports
UNION ALL
SELECT 'status' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(status) AS null_count FROM messy_reports
UNION ALL
SELECT 'notes' AS "column", 'string' AS data_type, count(*) AS row_count, count(*) - count(notes) AS null_count FROM messy_reports
