SELECT split_part(string_split(name, '/')[-1], '_', 1) AS token, count(*) AS objects,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes, count(DISTINCT sha256(content)) AS distinct_contents
FROM lake_objects WHERE lower(name) LIKE '%.pdf' GROUP BY 1
