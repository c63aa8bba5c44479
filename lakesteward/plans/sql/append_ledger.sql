WITH fp AS (SELECT name, string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash
    FROM lake_objects WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf')),
new AS (SELECT * FROM fp WHERE NOT EXISTS (
    SELECT 1 FROM hash_ledger l WHERE l.file_hash = fp.file_hash))
SELECT company, collection_name, file_name, file_hash, processed_at FROM hash_ledger
UNION ALL
SELECT NULL, 'annual_reports', file_name, file_hash, TIMESTAMPTZ '2024-02-01 00:00:00+00' FROM new
