WITH incoming AS (
  SELECT parse_filename(name) AS file_name, sha256(content) AS file_hash FROM lake_objects
  WHERE starts_with(name, 'incoming/') AND ends_with(name, '.pdf')),
candidate AS (
  SELECT i.*, c.dataset FROM incoming i
  LEFT JOIN (SELECT DISTINCT dataset FROM companies) c ON c.dataset = split_part(i.file_name, '_', 1) || '_reports'),
fresh AS (
  SELECT * FROM candidate c WHERE dataset IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM hash_ledger h WHERE h.company = c.dataset AND h.file_hash = c.file_hash)),
ledger AS (
  SELECT company AS dataset, collection_name FROM hash_ledger
  UNION ALL SELECT dataset, 'annual_reports' FROM fresh)
SELECT d.dataset,
       (SELECT count(*) FROM candidate c WHERE c.dataset IS NOT DISTINCT FROM d.dataset) AS candidates,
       (SELECT count(*) FROM fresh f WHERE f.dataset = d.dataset) AS new_files,
       (SELECT count(*) FROM ledger l WHERE l.dataset = d.dataset) AS ledger_rows,
       (SELECT count(DISTINCT collection_name) FROM ledger l WHERE l.dataset = d.dataset) AS collections
FROM (SELECT DISTINCT dataset FROM companies UNION ALL SELECT NULL) d
