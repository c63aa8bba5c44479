SELECT *, TIMESTAMPTZ '2024-01-31 02:00:00+00' AS valid_from, TIMESTAMPTZ '2024-02-01 02:00:00+00' AS valid_to, false AS is_current FROM (
SELECT collection_name, company, count(*) AS total_files,
       count(DISTINCT split_part(file_name, '_', 1)) AS total_companies,
       max(file_hash) AS last_hash
  FROM hash_ledger  GROUP BY collection_name, company)
