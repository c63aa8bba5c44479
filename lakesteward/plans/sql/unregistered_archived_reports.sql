SELECT name, sha256(content) AS file_hash, time_created
FROM lake_objects o WHERE starts_with(name, 'processed/pdfs/')
  AND NOT EXISTS (SELECT 1 FROM hash_ledger l WHERE l.file_hash = sha256(o.content))
