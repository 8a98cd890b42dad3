WITH l AS (
    SELECT page_id, substr(html, strpos(html, regexp_extract(html, '<div\s+[^>]*?id="eqlist"'))) AS list_html
    FROM geofon_pages
    WHERE regexp_matches(html, '<div\s+[^>]*?id="eqlist"')
),
parts AS (
    SELECT page_id, string_split_regex(list_html, '<div\s+class="flex-row row eqinfo-all (?:evnrow|oddrow)"\s*>') AS p FROM l
),
ev AS (
    SELECT page_id, p[i] AS before, p[i + 1] AS body
    FROM parts, range(1, len(p)) r(i)
),
f AS (
    SELECT page_id, body, before,
           regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(body, '(?s)<span\s+[^>]*?class="(?:[^"]*\s)?magbox(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS mag_text,
           regexp_matches(body, '<strong\b') AS has_place,
           regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(body, '(?s)<strong\b[^>]*>(.*?)</strong>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS place,
           regexp_extract(body, '<div\s+[^>]*?title="([^"]*)"', 1) AS title,
           CASE WHEN regexp_matches(body, '(?s)<div\s+[^>]*?class="(?:[^"]*\s)?row(?:\s[^"]*)?"[^>]*>.*?<div\s+[^>]*?class="(?:[^"]*\s)?row(?:\s[^"]*)?"[^>]*>')
                THEN regexp_extract(body, '(?s)<div\s+[^>]*?class="(?:[^"]*\s)?row(?:\s[^"]*)?"[^>]*>.*?<div\s+[^>]*?class="(?:[^"]*\s)?row(?:\s[^"]*)?"[^>]*>(.*?)</div>', 1) END AS row2,
           regexp_extract(before, '<a\s+[^>]*?href="([^"]*)"[^>]*>\s*$', 1) AS href
    FROM ev
),
g AS (
    SELECT *,
           string_split(title, ', ') AS coord,
           regexp_matches(row2, '(?s)<span\s+[^>]*?class="(?:[^"]*\s)?pull-right(?:\s[^"]*)?"[^>]*>(.*?)</span>') AS has_span
    FROM f
),
h AS (
    SELECT *,
           regexp_replace(replace(replace(coord[1], '°E', ''), '°W', ''), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS lon_txt,
           regexp_replace(replace(replace(coord[2], '°N', ''), '°S', ''), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS lat_txt,
           CASE WHEN has_span THEN regexp_replace(row2, '(?s)<span\s+[^>]*?class="(?:[^"]*\s)?pull-right(?:\s[^"]*)?"[^>]*>(.*?)</span>', '', 'g') ELSE row2 END AS time_html
    FROM g
)
SELECT page_id,
       CASE WHEN regexp_full_match(mag_text, '[+-]?[0-9]+(\.[0-9]*)?') THEN mag_text::DOUBLE END AS Magnitude,
       place AS Region,
       regexp_replace(split_part(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(regexp_replace(time_html, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '(', 1), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '.', 1), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DateTime_UTC,
       CASE WHEN has_span THEN regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(row2, '(?s)<span\s+[^>]*?class="(?:[^"]*\s)?pull-right(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '*', ''), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')
            ELSE regexp_extract(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(row2, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(\d+)\*?$', 1) END AS Depth_km,
       CASE WHEN len(coord) = 2 AND regexp_full_match(lon_txt, '[+-]?[0-9]+(\.[0-9]*)?')
                 AND regexp_full_match(lat_txt, '[+-]?[0-9]+(\.[0-9]*)?') THEN lat_txt::DOUBLE END AS Latitude,
       CASE WHEN len(coord) = 2 AND regexp_full_match(lon_txt, '[+-]?[0-9]+(\.[0-9]*)?')
                 AND regexp_full_match(lat_txt, '[+-]?[0-9]+(\.[0-9]*)?') THEN lon_txt::DOUBLE END AS Longitude,
       CASE WHEN contains(href, 'id=') THEN split_part(href, 'id=', 2) ELSE '' END AS Event_ID
FROM h
WHERE regexp_full_match(mag_text, '[+-]?[0-9]+(\.[0-9]*)?') AND has_place AND row2 IS NOT NULL
