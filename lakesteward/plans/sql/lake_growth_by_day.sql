SELECT CAST(make_timestamp(epoch_us(time_created)) AS DATE) AS day, CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) ELSE 'root' END AS prefix,
       count(*) AS objects, CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes
FROM lake_objects GROUP BY 1, 2
