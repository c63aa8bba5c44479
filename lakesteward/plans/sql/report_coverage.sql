WITH per AS (SELECT Hash, 'fiscal_years' AS t, count(*) AS n FROM fiscal_years WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'env_metrics' AS t, count(*) AS n FROM env_metrics WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'financials' AS t, count(*) AS n FROM financials WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'social_metrics' AS t, count(*) AS n FROM social_metrics WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'board_metrics' AS t, count(*) AS n FROM board_metrics WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'market_split' AS t, count(*) AS n FROM market_split WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'brand_lines' AS t, count(*) AS n FROM brand_lines WHERE Hash IS NOT NULL GROUP BY Hash
  UNION ALL SELECT Hash, 'drink_volumes' AS t, count(*) AS n FROM drink_volumes WHERE Hash IS NOT NULL GROUP BY Hash),
g AS (SELECT Hash, count(*) AS tables_present, list(t) AS present, sum(n) AS rows_total FROM per GROUP BY Hash)
SELECT Hash, tables_present,
       list_filter(['board_metrics', 'brand_lines', 'drink_volumes', 'env_metrics', 'financials', 'fiscal_years', 'market_split', 'social_metrics'], lambda x: NOT list_contains(present, x)) AS missing,
       CAST(rows_total AS BIGINT) AS rows_total
FROM g
