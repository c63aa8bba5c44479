SELECT count(*) AS total_objects,
       CAST((coalesce(sum(size), 0) + 5000) // 10000 AS DOUBLE) / 100 AS total_size_mb,
       min(time_created) AS oldest_file, max(time_created) AS newest_file
FROM lake_objects
