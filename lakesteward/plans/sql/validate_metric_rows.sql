WITH t AS (SELECT 'fiscal_years' AS table_name, Hash, Year FROM fiscal_years
  UNION ALL SELECT 'env_metrics' AS table_name, Hash, Year FROM env_metrics
  UNION ALL SELECT 'financials' AS table_name, Hash, Year FROM financials
  UNION ALL SELECT 'social_metrics' AS table_name, Hash, Year FROM social_metrics
  UNION ALL SELECT 'board_metrics' AS table_name, Hash, Year FROM board_metrics
  UNION ALL SELECT 'market_split' AS table_name, Hash, Year FROM market_split
  UNION ALL SELECT 'brand_lines' AS table_name, Hash, Year FROM brand_lines
  UNION ALL SELECT 'drink_volumes' AS table_name, Hash, Year FROM drink_volumes),
r AS (SELECT table_name, 'null_hash' AS reason FROM t WHERE Hash IS NULL
      UNION ALL SELECT table_name, 'bad_hash' FROM t
                WHERE Hash IS NOT NULL AND NOT regexp_full_match(Hash, '[0-9a-f]{64}')
      UNION ALL SELECT table_name, 'null_year' FROM t WHERE Year IS NULL)
SELECT table_name, reason, count(*) AS bad_rows FROM r GROUP BY table_name, reason
