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
       (SELECT count(*) FROM (SELECT DISTINCT * FROM drink_volumes)) AS distinct_rows FROM drink_volumes),
deduped AS (SELECT DISTINCT * FROM env_metrics),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Hash, Year
                             ORDER BY processed_at DESC, load_seq DESC) AS rn
  FROM deduped WHERE Hash IS NOT NULL AND Year IS NOT NULL),
changes AS (
  SELECT a.Hash, a.Year, a.Carbon_emissions AS new_val, b.Carbon_emissions AS old_val
  FROM ranked a JOIN ranked b ON a.Hash = b.Hash AND a.Year = b.Year AND a.rn = 1 AND b.rn = 2
  WHERE a.Carbon_emissions IS NOT NULL AND b.Carbon_emissions IS NOT NULL
    AND a.Carbon_emissions <> b.Carbon_emissions
    AND a.Carbon_emissions <> -1 AND b.Carbon_emissions <> -1)
SELECT 'maint_20240201_000000' AS run_id, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS run_date,
       CAST((SELECT sum(n - keys) FROM d) AS BIGINT) AS duplicates_found,
       (SELECT count(*) FROM changes) AS scd_changes, (SELECT count(*) FROM changes) AS scd1_applied,
       CAST(8 AS BIGINT) AS snapshots_count, CAST(8 AS BIGINT) AS tables_checked, 'completed' AS status
