WITH d AS (
SELECT 'fiscal_years' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fiscal_years)) AS distinct_rows FROM fiscal_years
UNION ALL
SELECT 'env_metrics' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM env_metrics)) AS distinct_rows FROM env_metrics
UNION ALL
SELECT 'financials' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM financials)) AS distinct_rows FROM financials
UNION ALL
SELECT 'social_metrics' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM social_metrics)) AS distinct_rows FROM social_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM board_metrics)) AS distinct_rows FROM board_metrics
UNION ALL
SELECT 'market_split' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM market_split)) AS distinct_rows FROM market_split
UNION ALL
SELECT 'brand_lines' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM brand_lines)) AS distinct_rows FROM brand_lines
UNION ALL
SELECT 'drink_volumes' AS table_name, count(*) AS n, count(DISTINCT Hash) AS keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM drink_volumes)) AS distinct_rows FROM drink_volumes)
SELECT table_name, n AS rows_before, CASE WHEN n - keys > 0 THEN distinct_rows ELSE n END AS rows_after,
       n - keys > 0 AS rewritten FROM d
