SELECT file_hash, count(*) AS entries, count(DISTINCT file_name) AS distinct_names,
       count(DISTINCT company) AS companies, min(processed_at) AS first_processed_at,
       max(processed_at) AS last_processed_at
FROM hash_ledger WHERE file_hash IS NOT NULL GROUP BY file_hash HAVING count(*) >= 2
