WITH t AS (SELECT depth, lower(regexp_replace(depth, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS _dv FROM messy_reports),
u AS (SELECT depth, _dv, regexp_replace(_dv, '[^0-9.]', '', 'g') AS _dd FROM t),
v AS (SELECT depth, _dv, CASE WHEN regexp_full_match(_dd, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN try_cast(_dd AS DOUBLE) END AS _num FROM u)
SELECT depth, round_even(CASE WHEN _num <= 700 THEN
                CASE WHEN contains(_dv, 'km') OR contains(_dv, 'kilometer') THEN _num
                     WHEN contains(_dv, 'meter') THEN _num / 1000
                     WHEN contains(_dv, 'mile') THEN _num * 1.60934
                     ELSE _num END END * 100, 0) / 100 AS depth_km
FROM v
