WITH g AS (
    SELECT file_path, line_no,
           cells[list_filter(range(1, len(header) + 1),
                        lambda i: header[i] IN ('source', 'Data_source', 'data_source', 'Source') AND cells[i] IS NOT NULL)[1]] AS given_source
    FROM landed_rows
)
SELECT file_path, line_no, given_source,
       coalesce(given_source, CASE WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'usgs') THEN 'USGS' WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'geofon') THEN 'GEOFON'
                WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'emsc') THEN 'EMSC'
                WHEN contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'api') OR contains(lower((CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '.\.[^.]*$') THEN regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') ELSE regexp_extract(file_path, '([^/]*)$', 1) END)), 'dataset') THEN 'API' ELSE 'UNKNOWN' END) AS source
FROM g
