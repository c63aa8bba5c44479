SELECT CASE WHEN strpos(name, '.') > 0 THEN lower(string_split(name, '.')[-1])
            ELSE 'unknown' END AS extension, count(*) AS object_count
FROM lake_objects GROUP BY 1
