SELECT CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) ELSE 'root' END AS prefix, count(*) AS object_count,
       CAST(sum((coalesce(size, 0) + 500) // 1000) AS DOUBLE) / 1000 AS size_mb
FROM lake_objects GROUP BY 1
