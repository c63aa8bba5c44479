WITH owners AS (SELECT DISTINCT Hash, company_id FROM fiscal_years WHERE Hash IS NOT NULL AND company_id IS NOT NULL),
newest AS (SELECT Hash, Year, Carbon_emissions AS v FROM env_metrics WHERE Year IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY Hash, Year ORDER BY processed_at DESC, load_seq DESC) = 1)
SELECT company_id, Year, count(*), min(v), max(v), CASE WHEN min(v) > 0 THEN 100 * (max(v) / min(v) - 1) END
FROM newest JOIN owners USING (Hash) WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -1
GROUP BY company_id, Year HAVING count(*) > 1 AND min(v) < max(v)
