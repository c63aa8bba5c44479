WITH known AS (SELECT DISTINCT sha256(content) AS h FROM lake_objects
               UNION SELECT file_hash FROM hash_ledger WHERE file_hash IS NOT NULL),
rows AS (SELECT 'fiscal_years' AS table_name, Hash FROM fiscal_years
  UNION ALL SELECT 'env_metrics' AS table_name, Hash FROM env_metrics
  UNION ALL SELECT 'financials' AS table_name, Hash FROM financials
  UNION ALL SELECT 'social_metrics' AS table_name, Hash FROM social_metrics
  UNION ALL SELECT 'board_metrics' AS table_name, Hash FROM board_metrics
  UNION ALL SELECT 'market_split' AS table_name, Hash FROM market_split
  UNION ALL SELECT 'brand_lines' AS table_name, Hash FROM brand_lines
  UNION ALL SELECT 'drink_volumes' AS table_name, Hash FROM drink_volumes)
SELECT table_name,
       count(*) FILTER (WHERE r.Hash IS NOT NULL AND k.h IS NULL) AS orphan_rows,
       count(DISTINCT r.Hash) FILTER (WHERE r.Hash IS NOT NULL AND k.h IS NULL) AS orphan_hashes,
       count(*) FILTER (WHERE r.Hash IS NULL) AS null_hash_rows
FROM rows r LEFT JOIN known k ON r.Hash = k.h GROUP BY table_name
