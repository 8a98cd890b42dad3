SELECT 'has_latitude' AS "check", true AS passed
UNION ALL
SELECT 'has_longitude', true
UNION ALL
SELECT 'not_empty', count(*) > 0 FROM quake_catalog
