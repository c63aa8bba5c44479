WITH fp AS (SELECT name, string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash
    FROM lake_objects WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf')),
new AS (SELECT * FROM fp WHERE NOT EXISTS (
    SELECT 1 FROM hash_ledger l WHERE l.file_hash = fp.file_hash)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY file_hash ORDER BY name) AS k FROM new)
SELECT name, file_name, file_hash FROM firsts WHERE k = 1
