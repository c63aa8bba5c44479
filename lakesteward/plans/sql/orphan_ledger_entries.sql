SELECT company, collection_name, file_name, file_hash, processed_at
FROM hash_ledger l
WHERE NOT EXISTS (SELECT 1 FROM lake_objects o WHERE sha256(o.content) = l.file_hash)
