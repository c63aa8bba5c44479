SELECT 'fiscal_years' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM fiscal_years
UNION ALL
SELECT 'env_metrics' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM env_metrics
UNION ALL
SELECT 'financials' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM financials
UNION ALL
SELECT 'social_metrics' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM social_metrics
UNION ALL
SELECT 'board_metrics' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM board_metrics
UNION ALL
SELECT 'market_split' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM market_split
UNION ALL
SELECT 'brand_lines' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM brand_lines
UNION ALL
SELECT 'drink_volumes' AS table_name, max(Year) AS max_year, max(processed_at) AS last_processed_at,
       count(*) FILTER (WHERE Year >= 2023) AS recent_rows, count(*) FILTER (WHERE Year >= 2023) > 0 AS fresh
FROM drink_volumes
