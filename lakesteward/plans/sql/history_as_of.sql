SELECT collection_name, company, count(*) AS total_files,
       count(DISTINCT split_part(file_name, '_', 1)) AS total_companies,
       max(file_hash) AS last_hash
  FROM hash_ledger WHERE processed_at < TIMESTAMPTZ '2023-07-01 00:00:00+00' GROUP BY collection_name, company
