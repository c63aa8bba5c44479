SELECT DISTINCT file_hash FROM hash_ledger WHERE file_hash IS NOT NULL
