WITH early AS (SELECT collection_name, company, count(*) AS total_files,
       count(DISTINCT split_part(file_name, '_', 1)) AS total_companies,
       max(file_hash) AS last_hash
  FROM hash_ledger WHERE processed_at < TIMESTAMPTZ '2023-07-01 00:00:00+00' GROUP BY collection_name, company),
full_rollup AS (SELECT collection_name, company, count(*) AS total_files,
       count(DISTINCT split_part(file_name, '_', 1)) AS total_companies,
       max(file_hash) AS last_hash
  FROM hash_ledger  GROUP BY collection_name, company)
SELECT e.*, TIMESTAMPTZ '2024-01-31 02:00:00+00' AS valid_from, CASE WHEN f.total_files IS NULL THEN TIMESTAMPTZ '2024-02-01 02:00:00+00' END AS valid_to,
       f.total_files IS NOT NULL AS is_current
FROM early e LEFT JOIN full_rollup f ON e.collection_name IS NOT DISTINCT FROM f.collection_name AND e.company IS NOT DISTINCT FROM f.company
    AND e.total_files = f.total_files AND e.total_companies = f.total_companies
    AND e.last_hash IS NOT DISTINCT FROM f.last_hash
UNION ALL
SELECT f.*, TIMESTAMPTZ '2024-02-01 02:00:00+00', NULL, true FROM full_rollup f
WHERE NOT EXISTS (SELECT 1 FROM early e WHERE e.collection_name IS NOT DISTINCT FROM f.collection_name AND e.company IS NOT DISTINCT FROM f.company
    AND e.total_files = f.total_files AND e.total_companies = f.total_companies
    AND e.last_hash IS NOT DISTINCT FROM f.last_hash)
