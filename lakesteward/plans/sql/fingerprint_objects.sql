WITH fp AS (SELECT name, string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash
    FROM lake_objects WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf'))
SELECT name, file_name, file_hash FROM fp
