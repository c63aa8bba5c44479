WITH fp AS (SELECT name, string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash
    FROM lake_objects WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf'))
SELECT fp.name, fp.file_name, fp.file_hash,
       (SELECT count(DISTINCT l.file_hash) FROM hash_ledger l WHERE l.file_name = fp.file_name) AS known_versions
FROM fp
WHERE EXISTS (SELECT 1 FROM hash_ledger l WHERE l.file_name = fp.file_name)
  AND NOT EXISTS (SELECT 1 FROM hash_ledger l WHERE l.file_name = fp.file_name AND l.file_hash = fp.file_hash)
