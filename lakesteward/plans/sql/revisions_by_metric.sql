WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Hash, Year
                             ORDER BY processed_at DESC, load_seq DESC) AS rn
  FROM env_metrics WHERE Hash IS NOT NULL AND Year IS NOT NULL),
pairs AS (SELECT a.Carbon_emissions AS n_Carbon_emissions, b.Carbon_emissions AS o_Carbon_emissions, a.scope1_t AS n_scope1_t, b.scope1_t AS o_scope1_t, a.scope2_t AS n_scope2_t, b.scope2_t AS o_scope2_t, a.scope3_t AS n_scope3_t, b.scope3_t AS o_scope3_t, a.energy_mwh AS n_energy_mwh, b.energy_mwh AS o_energy_mwh, a.water_m3 AS n_water_m3, b.water_m3 AS o_water_m3
  FROM ranked a JOIN ranked b ON a.Hash = b.Hash AND a.Year = b.Year AND a.rn = 1 AND b.rn = 2)
SELECT 'Carbon_emissions' AS column_name,
  count(*) FILTER (WHERE n_Carbon_emissions IS NOT NULL AND o_Carbon_emissions IS NOT NULL AND n_Carbon_emissions <> o_Carbon_emissions AND n_Carbon_emissions <> -1 AND o_Carbon_emissions <> -1) AS changed_keys,
  count(*) FILTER (WHERE n_Carbon_emissions IS NOT NULL AND o_Carbon_emissions IS NOT NULL AND n_Carbon_emissions <> o_Carbon_emissions AND (n_Carbon_emissions = -1 OR o_Carbon_emissions = -1)) AS sentinel_blocked
FROM pairs
UNION ALL
SELECT 'scope1_t' AS column_name,
  count(*) FILTER (WHERE n_scope1_t IS NOT NULL AND o_scope1_t IS NOT NULL AND n_scope1_t <> o_scope1_t AND n_scope1_t <> -1 AND o_scope1_t <> -1) AS changed_keys,
  count(*) FILTER (WHERE n_scope1_t IS NOT NULL AND o_scope1_t IS NOT NULL AND n_scope1_t <> o_scope1_t AND (n_scope1_t = -1 OR o_scope1_t = -1)) AS sentinel_blocked
FROM pairs
UNION ALL
SELECT 'scope2_t' AS column_name,
  count(*) FILTER (WHERE n_scope2_t IS NOT NULL AND o_scope2_t IS NOT NULL AND n_scope2_t <> o_scope2_t AND n_scope2_t <> -1 AND o_scope2_t <> -1) AS changed_keys,
  count(*) FILTER (WHERE n_scope2_t IS NOT NULL AND o_scope2_t IS NOT NULL AND n_scope2_t <> o_scope2_t AND (n_scope2_t = -1 OR o_scope2_t = -1)) AS sentinel_blocked
FROM pairs
UNION ALL
SELECT 'scope3_t' AS column_name,
  count(*) FILTER (WHERE n_scope3_t IS NOT NULL AND o_scope3_t IS NOT NULL AND n_scope3_t <> o_scope3_t AND n_scope3_t <> -1 AND o_scope3_t <> -1) AS changed_keys,
  count(*) FILTER (WHERE n_scope3_t IS NOT NULL AND o_scope3_t IS NOT NULL AND n_scope3_t <> o_scope3_t AND (n_scope3_t = -1 OR o_scope3_t = -1)) AS sentinel_blocked
FROM pairs
UNION ALL
SELECT 'energy_mwh' AS column_name,
  count(*) FILTER (WHERE n_energy_mwh IS NOT NULL AND o_energy_mwh IS NOT NULL AND n_energy_mwh <> o_energy_mwh AND n_energy_mwh <> -1 AND o_energy_mwh <> -1) AS changed_keys,
  count(*) FILTER (WHERE n_energy_mwh IS NOT NULL AND o_energy_mwh IS NOT NULL AND n_energy_mwh <> o_energy_mwh AND (n_energy_mwh = -1 OR o_energy_mwh = -1)) AS sentinel_blocked
FROM pairs
UNION ALL
SELECT 'water_m3' AS column_name,
  count(*) FILTER (WHERE n_water_m3 IS NOT NULL AND o_water_m3 IS NOT NULL AND n_water_m3 <> o_water_m3 AND n_water_m3 <> -1 AND o_water_m3 <> -1) AS changed_keys,
  count(*) FILTER (WHERE n_water_m3 IS NOT NULL AND o_water_m3 IS NOT NULL AND n_water_m3 <> o_water_m3 AND (n_water_m3 = -1 OR o_water_m3 = -1)) AS sentinel_blocked
FROM pairs
