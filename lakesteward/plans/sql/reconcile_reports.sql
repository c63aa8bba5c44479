WITH o AS (SELECT sha256(content) AS h, count(*) AS n, bool_or(lower(name) LIKE '%.pdf') AS pdf FROM lake_objects GROUP BY 1),
l AS (SELECT file_hash AS h, count(*) AS n FROM hash_ledger WHERE file_hash IS NOT NULL GROUP BY 1),
t AS (SELECT h, count(*) AS n FROM (
  SELECT DISTINCT Hash AS h FROM fiscal_years
  UNION ALL SELECT DISTINCT Hash AS h FROM env_metrics
  UNION ALL SELECT DISTINCT Hash AS h FROM financials
  UNION ALL SELECT DISTINCT Hash AS h FROM social_metrics
  UNION ALL SELECT DISTINCT Hash AS h FROM board_metrics
  UNION ALL SELECT DISTINCT Hash AS h FROM market_split
  UNION ALL SELECT DISTINCT Hash AS h FROM brand_lines
  UNION ALL SELECT DISTINCT Hash AS h FROM drink_volumes) WHERE h IS NOT NULL GROUP BY 1),
a AS (SELECT h FROM o WHERE pdf UNION SELECT h FROM l UNION SELECT h FROM t)
SELECT h, coalesce(o.n, 0), coalesce(l.n, 0), coalesce(t.n, 0),
       CASE WHEN o.n IS NULL THEN 'find_source' WHEN l.n IS NULL THEN 'ingest' WHEN t.n IS NULL THEN 'extract' ELSE 'none' END
FROM a LEFT JOIN o USING (h) LEFT JOIN l USING (h) LEFT JOIN t USING (h)
