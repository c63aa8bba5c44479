SELECT sha256(content) AS file_hash, count(*) AS copies,
       list_sort(list(name)) AS names,
       (count(*) - 1) * max(octet_length(content)) AS wasted_bytes
FROM lake_objects GROUP BY 1 HAVING count(*) >= 2
