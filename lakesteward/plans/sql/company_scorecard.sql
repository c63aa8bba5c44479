WITH owners AS (SELECT DISTINCT Hash, company_id FROM fiscal_years WHERE Hash IS NOT NULL AND company_id IS NOT NULL),
v AS (SELECT 'Carbon_emissions' AS m, Hash, Year, Carbon_emissions::DOUBLE AS v, processed_at FROM env_metrics
  UNION ALL SELECT 'revenue_m' AS m, Hash, Year, revenue_m::DOUBLE AS v, processed_at FROM financials
  UNION ALL SELECT 'headcount' AS m, Hash, Year, headcount::DOUBLE AS v, processed_at FROM social_metrics
  UNION ALL SELECT 'women_pct' AS m, Hash, Year, women_pct::DOUBLE AS v, processed_at FROM social_metrics
  UNION ALL SELECT 'independent_pct' AS m, Hash, Year, independent_pct::DOUBLE AS v, processed_at FROM board_metrics),
r AS (SELECT company_id, Year, m, v,
             row_number() OVER (PARTITION BY company_id, Year, m ORDER BY processed_at DESC NULLS LAST, v DESC) AS n
      FROM v JOIN owners USING (Hash) WHERE Year IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) AND v <> -1),
y AS (SELECT company_id, Year, max(v) FILTER (m = 'Carbon_emissions') AS Carbon_emissions, max(v) FILTER (m = 'revenue_m') AS revenue_m, max(v) FILTER (m = 'headcount') AS headcount, max(v) FILTER (m = 'women_pct') AS women_pct, max(v) FILTER (m = 'independent_pct') AS independent_pct
      FROM r WHERE n = 1 GROUP BY company_id, Year)
SELECT y.company_id, y.Year, c.company_name, y.Carbon_emissions,
       CASE WHEN p.Carbon_emissions > 0 THEN 100 * (y.Carbon_emissions / p.Carbon_emissions - 1) END,
       y.revenue_m, y.headcount, y.women_pct, y.independent_pct
FROM y LEFT JOIN y p ON p.company_id = y.company_id AND p.Year = y.Year - 1 LEFT JOIN companies c ON c.company_id = y.company_id
