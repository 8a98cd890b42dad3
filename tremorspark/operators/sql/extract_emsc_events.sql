WITH t AS (
    SELECT page_id,
           regexp_extract(html, '(?s)<table\s+[^>]*?class="([^"]*)"[^>]*>(.*?)</table>', 1) AS cls,
           regexp_extract(html, '(?s)<table\s+[^>]*?class="([^"]*)"[^>]*>(.*?)</table>', 2) AS body
    FROM emsc_pages
),
r AS (
    SELECT page_id, regexp_extract_all(body, '(?s)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
    FROM t
    WHERE list_contains(string_split(cls, ' '), 'eqs') AND list_contains(string_split(cls, ' '), 'table-scroll')
),
x AS (
    SELECT page_id, unnest(trs[2:]) AS tr FROM r
)
SELECT page_id,
       array_to_string(string_split_regex(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbdat(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbdat(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '(?i)<br\s*/?>', ' ', 'g'), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\s+')[1:2], ' ') AS date_time_UTC,
       regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tblat(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tblat(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS latitude_deg,
       regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tblon(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tblon(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS longitude_deg,
       regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbdep(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbdep(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS depth_km,
       regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbmag(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbmag(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS magnitude_value,
       regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbmagtyp(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbmagtyp(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS magnitude_type,
       regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbreg(?:\s[^"]*)?"[^>]*>(.*?)</td>') THEN regexp_extract(tr, '(?s)<td\s+[^>]*?class="(?:[^"]*\s)?tbreg(?:\s[^"]*)?"[^>]*>(.*?)</td>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS region
FROM x
