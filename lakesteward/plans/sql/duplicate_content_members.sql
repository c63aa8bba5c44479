WITH h AS (SELECT name, sha256(content) AS file_hash, octet_length(content) AS len FROM lake_objects),
g AS (SELECT file_hash, count(*) AS copies, max(len) AS len FROM h GROUP BY file_hash HAVING count(*) >= 2)
SELECT h.file_hash, h.name, g.copies, (g.copies - 1) * g.len AS wasted_bytes
FROM h JOIN g ON h.file_hash = g.file_hash
