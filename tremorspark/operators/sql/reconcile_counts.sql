WITH t AS (
    SELECT regexp_extract(url, '[?&]q=([^&#]*)', 1) AS search_id,
           regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(html, '(?s)<div\s+[^>]*?id="nbres"[^>]*>(.*?)</div>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS nb,
           regexp_extract(html, '(?s)<table\s+[^>]*?class="([^"]*)"[^>]*>(.*?)</table>', 1) AS cls,
           regexp_extract(html, '(?s)<table\s+[^>]*?class="([^"]*)"[^>]*>(.*?)</table>', 2) AS body
    FROM emsc_pages
),
p AS (
    SELECT search_id,
           CASE WHEN regexp_full_match(string_split_regex(nb, '\s+')[2], '[0-9]+')
                THEN string_split_regex(nb, '\s+')[2]::BIGINT END AS expected,
           CASE WHEN list_contains(string_split(cls, ' '), 'eqs') AND list_contains(string_split(cls, ' '), 'table-scroll')
                THEN greatest(len(regexp_extract_all(body, '(?s)<tr\b[^>]*>(.*?)</tr>', 1)) - 1, 0) ELSE 0 END AS extracted
    FROM t
)
SELECT search_id, max(expected) AS expected, sum(extracted)::BIGINT AS extracted,
       coalesce(max(expected) = sum(extracted), false) AS matches
FROM p
GROUP BY search_id
ORDER BY search_id
