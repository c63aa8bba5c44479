SELECT collection_name, company, count(*) AS total_files,
       count(DISTINCT split_part(file_name, '_', 1)) AS total_companies,
       max(file_hash) AS last_hash
  FROM hash_ledger  GROUP BY collection_name, company
