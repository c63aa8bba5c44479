SELECT name, coalesce(c, 'UNKNOWN') AS classification FROM (VALUES
    ('companies', NULL), ('hash_ledger', 'INTERNAL'), ('fiscal_years', 'PUBLIC'),
    ('env_metrics', 'PUBLIC'), ('financials', 'PUBLIC'), ('social_metrics', 'PUBLIC'),
    ('board_metrics', 'PUBLIC'), ('market_split', 'PUBLIC'), ('brand_lines', 'PUBLIC'),
    ('drink_volumes', 'PUBLIC')) AS t(name, c)
