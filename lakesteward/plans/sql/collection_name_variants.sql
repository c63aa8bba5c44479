WITH s AS (SELECT collection_name, count(*) AS n FROM hash_ledger
           WHERE collection_name IS NOT NULL GROUP BY collection_name)
SELECT lower(trim(collection_name)) AS collection, list_sort(list(collection_name)) AS spellings,
       count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY 1 HAVING count(*) > 1
