WITH t AS (
    SELECT place, replace(replace(replace(place, 'Prefecture', ''), 'region', ''), 'central', '') AS s
    FROM messy_reports
),
u AS (
    SELECT place,
           CASE WHEN strpos(s, ',') > 0
                 AND contains(lower(regexp_replace(string_split(s, ',')[-1], '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'japan')
                THEN array_to_string(string_split(s, ',')[1:len(string_split(s, ',')) - 1], ',')
                ELSE s END AS k
    FROM t
),
v AS (SELECT place, regexp_replace(k, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k FROM u)
SELECT place,
       array_to_string(list_transform(range(1, length(k) + 1), lambda i:
           CASE WHEN i = 1 OR NOT regexp_matches(substr(k, i::BIGINT - 1, 1), '\p{L}')
                THEN upper(substr(k, i, 1)) ELSE lower(substr(k, i, 1)) END), '') AS region
FROM v
