SELECT collection_name, file_name, file_hash, company FROM hash_ledger
