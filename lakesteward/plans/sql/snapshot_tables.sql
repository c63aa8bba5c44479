SELECT table_name, table_name || '_snap_20240201' AS snapshot, 'created' AS status
FROM (VALUES ('fiscal_years'), ('env_metrics'), ('financials'), ('social_metrics'), ('board_metrics'), ('market_split'), ('brand_lines'), ('drink_volumes')) AS t(table_name)
