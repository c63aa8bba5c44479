SELECT 'fiscal_years' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'company_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "company_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "company_id" = -1) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'report_kind' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "report_kind" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'fiscal_year_end' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "fiscal_year_end" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'currency' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "currency" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'pages' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "pages" IS NULL) AS null_rows, count(*) FILTER (WHERE "pages" = -1) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'fiscal_years' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM fiscal_years
UNION ALL
SELECT 'env_metrics' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'Carbon_emissions' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Carbon_emissions" IS NULL) AS null_rows, count(*) FILTER (WHERE "Carbon_emissions" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'scope1_t' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "scope1_t" IS NULL) AS null_rows, count(*) FILTER (WHERE "scope1_t" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'scope2_t' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "scope2_t" IS NULL) AS null_rows, count(*) FILTER (WHERE "scope2_t" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'scope3_t' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "scope3_t" IS NULL) AS null_rows, count(*) FILTER (WHERE "scope3_t" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'energy_mwh' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "energy_mwh" IS NULL) AS null_rows, count(*) FILTER (WHERE "energy_mwh" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'water_m3' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "water_m3" IS NULL) AS null_rows, count(*) FILTER (WHERE "water_m3" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'unit' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "unit" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'source_page' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "source_page" IS NULL) AS null_rows, count(*) FILTER (WHERE "source_page" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'load_seq' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "load_seq" IS NULL) AS null_rows, count(*) FILTER (WHERE "load_seq" = -1) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'env_metrics' AS table_name, 'last_updated_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "last_updated_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM env_metrics
UNION ALL
SELECT 'financials' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'revenue_m' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "revenue_m" IS NULL) AS null_rows, count(*) FILTER (WHERE "revenue_m" = -1) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'ebitda_m' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "ebitda_m" IS NULL) AS null_rows, count(*) FILTER (WHERE "ebitda_m" = -1) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'net_income_m' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "net_income_m" IS NULL) AS null_rows, count(*) FILTER (WHERE "net_income_m" = -1) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'capex_m' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "capex_m" IS NULL) AS null_rows, count(*) FILTER (WHERE "capex_m" = -1) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'currency' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "currency" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM financials
UNION ALL
SELECT 'financials' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM financials
UNION ALL
SELECT 'social_metrics' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'headcount' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "headcount" IS NULL) AS null_rows, count(*) FILTER (WHERE "headcount" = -1) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'women_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "women_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "women_pct" = -1) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'women_mgmt_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "women_mgmt_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "women_mgmt_pct" = -1) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'turnover_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "turnover_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "turnover_pct" = -1) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'nationalities' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "nationalities" IS NULL) AS null_rows, count(*) FILTER (WHERE "nationalities" = -1) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'social_metrics' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM social_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'board_size' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "board_size" IS NULL) AS null_rows, count(*) FILTER (WHERE "board_size" = -1) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'independent_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "independent_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "independent_pct" = -1) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'women_board_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "women_board_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "women_board_pct" = -1) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'ceo_is_chair' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "ceo_is_chair" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM board_metrics
UNION ALL
SELECT 'market_split' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM market_split
UNION ALL
SELECT 'market_split' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM market_split
UNION ALL
SELECT 'market_split' AS table_name, 'market' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "market" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM market_split
UNION ALL
SELECT 'market_split' AS table_name, 'revenue_share_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "revenue_share_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "revenue_share_pct" = -1) AS sentinel_rows FROM market_split
UNION ALL
SELECT 'market_split' AS table_name, 'growth_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "growth_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "growth_pct" = -1) AS sentinel_rows FROM market_split
UNION ALL
SELECT 'market_split' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM market_split
UNION ALL
SELECT 'brand_lines' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'brand_lines' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'brand_lines' AS table_name, 'brand' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "brand" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'brand_lines' AS table_name, 'category' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "category" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'brand_lines' AS table_name, 'is_priority' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "is_priority" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'brand_lines' AS table_name, 'organic_growth_pct' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "organic_growth_pct" IS NULL) AS null_rows, count(*) FILTER (WHERE "organic_growth_pct" = -1) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'brand_lines' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM brand_lines
UNION ALL
SELECT 'drink_volumes' AS table_name, 'Hash' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Hash" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM drink_volumes
UNION ALL
SELECT 'drink_volumes' AS table_name, 'Year' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "Year" IS NULL) AS null_rows, count(*) FILTER (WHERE "Year" = -1) AS sentinel_rows FROM drink_volumes
UNION ALL
SELECT 'drink_volumes' AS table_name, 'category' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "category" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM drink_volumes
UNION ALL
SELECT 'drink_volumes' AS table_name, 'market' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "market" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM drink_volumes
UNION ALL
SELECT 'drink_volumes' AS table_name, 'volume_m9l' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "volume_m9l" IS NULL) AS null_rows, count(*) FILTER (WHERE "volume_m9l" = -1) AS sentinel_rows FROM drink_volumes
UNION ALL
SELECT 'drink_volumes' AS table_name, 'net_sales_m' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "net_sales_m" IS NULL) AS null_rows, count(*) FILTER (WHERE "net_sales_m" = -1) AS sentinel_rows FROM drink_volumes
UNION ALL
SELECT 'drink_volumes' AS table_name, 'processed_at' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE "processed_at" IS NULL) AS null_rows, CAST(0 AS BIGINT) AS sentinel_rows FROM drink_volumes
