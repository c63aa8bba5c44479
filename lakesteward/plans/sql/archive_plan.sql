WITH fp AS (SELECT name, string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash
    FROM lake_objects WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf')),
new AS (SELECT * FROM fp WHERE NOT EXISTS (
    SELECT 1 FROM hash_ledger l WHERE l.file_hash = fp.file_hash)),
plan AS (SELECT name AS src, 'processed/pdfs/2024/02/01/' || file_name AS dst FROM new),
flagged AS (SELECT src, dst, (count(*) OVER (PARTITION BY dst) > 1
    OR EXISTS (SELECT 1 FROM lake_objects o WHERE o.name = plan.dst)) AS collision FROM plan)
SELECT src, dst, collision FROM flagged
