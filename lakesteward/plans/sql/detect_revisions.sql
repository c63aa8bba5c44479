WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Hash, Year
                             ORDER BY processed_at DESC, load_seq DESC) AS rn
  FROM env_metrics WHERE Hash IS NOT NULL AND Year IS NOT NULL),
changes AS (
  SELECT a.Hash, a.Year, a.Carbon_emissions AS new_val, b.Carbon_emissions AS old_val
  FROM ranked a JOIN ranked b ON a.Hash = b.Hash AND a.Year = b.Year AND a.rn = 1 AND b.rn = 2
  WHERE a.Carbon_emissions IS NOT NULL AND b.Carbon_emissions IS NOT NULL
    AND a.Carbon_emissions <> b.Carbon_emissions
    AND a.Carbon_emissions <> -1 AND b.Carbon_emissions <> -1)
SELECT Hash, Year, new_val, old_val FROM changes
