WITH known AS (SELECT DISTINCT sha256(content) AS h FROM lake_objects
               UNION SELECT file_hash FROM hash_ledger WHERE file_hash IS NOT NULL),
per AS (SELECT 'fiscal_years' AS table_name, Hash, count(*) AS rows FROM fiscal_years WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'env_metrics' AS table_name, Hash, count(*) AS rows FROM env_metrics WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'financials' AS table_name, Hash, count(*) AS rows FROM financials WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'social_metrics' AS table_name, Hash, count(*) AS rows FROM social_metrics WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'board_metrics' AS table_name, Hash, count(*) AS rows FROM board_metrics WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'market_split' AS table_name, Hash, count(*) AS rows FROM market_split WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'brand_lines' AS table_name, Hash, count(*) AS rows FROM brand_lines WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT 'drink_volumes' AS table_name, Hash, count(*) AS rows FROM drink_volumes WHERE Hash IS NOT NULL GROUP BY Hash)
SELECT table_name, Hash, lower(trim(Hash)) AS repaired_hash, rows FROM per
WHERE Hash NOT IN (SELECT h FROM known) AND lower(trim(Hash)) IN (SELECT h FROM known)
