SELECT CAST(make_timestamp(epoch_us(processed_at)) AS DATE) AS day, company, count(*) AS files,
       count(DISTINCT file_hash) AS distinct_hashes
FROM hash_ledger GROUP BY 1, 2
