WITH t AS (SELECT place, split_part(place, ',', 1) AS head FROM usgs_feed),
u AS (
    SELECT place, head,
           CASE WHEN regexp_replace(head, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(head, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[\s\p{Z}]+') END AS toks
    FROM t
)
SELECT place,
       CASE WHEN list_contains(toks, 'of') THEN array_to_string(toks[5:], ' ') ELSE head END AS region
FROM u
