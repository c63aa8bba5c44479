WITH deduped AS (SELECT DISTINCT * FROM env_metrics),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Hash, Year
                             ORDER BY processed_at DESC, load_seq DESC) AS rn
  FROM deduped WHERE Hash IS NOT NULL AND Year IS NOT NULL),
changes AS (
  SELECT a.Hash, a.Year, a.Carbon_emissions AS new_val
  FROM ranked a JOIN ranked b ON a.Hash = b.Hash AND a.Year = b.Year AND a.rn = 1 AND b.rn = 2
  WHERE a.Carbon_emissions IS NOT NULL AND b.Carbon_emissions IS NOT NULL
    AND a.Carbon_emissions <> b.Carbon_emissions
    AND a.Carbon_emissions <> -1 AND b.Carbon_emissions <> -1),
changed AS (
  SELECT count(*) AS n FROM deduped e JOIN changes c ON e.Hash = c.Hash AND e.Year = c.Year
  WHERE e.Carbon_emissions IS DISTINCT FROM c.new_val
     OR e.last_updated_at IS DISTINCT FROM TIMESTAMPTZ '2024-02-01 00:00:00+00')
SELECT t AS table_name, t || '_snap_20240201' AS snapshot,
       CASE WHEN t = 'env_metrics' THEN n ELSE 0 END AS rows_added,
       CASE WHEN t = 'env_metrics' THEN n ELSE 0 END AS rows_removed
FROM (VALUES ('fiscal_years'), ('env_metrics'), ('financials'), ('social_metrics'),
             ('board_metrics'), ('market_split'), ('brand_lines'), ('drink_volumes')) AS v(t),
     changed
