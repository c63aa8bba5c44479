SELECT company, collection_name, file_name, file_hash, processed_at FROM hash_ledger
