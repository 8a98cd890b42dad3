WITH src AS (SELECT mag, replace(replace(lower(regexp_replace(mag, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'point', '.'), ' ', '') AS _ms FROM messy_reports)
SELECT mag,
       CASE WHEN regexp_full_match(_ms, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(_ms AS DOUBLE)
                 WHEN list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, 1, strpos(_ms, '.') - 1) END) IS NOT NULL
                  AND list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, strpos(_ms, '.') + 1) END) IS NOT NULL
                 THEN ((list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, 1, strpos(_ms, '.') - 1) END) - 1)::VARCHAR || '.' ||
                       (list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], CASE WHEN strpos(_ms, '.') > 0 THEN substr(_ms, strpos(_ms, '.') + 1) END) - 1)::VARCHAR)::DOUBLE
                 WHEN list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], _ms) IS NOT NULL THEN (list_position(['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], _ms) - 1)::DOUBLE
            END AS magnitude
FROM src
