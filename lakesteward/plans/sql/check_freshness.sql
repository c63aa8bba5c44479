SELECT 'freshness' AS "check", count(*) FILTER (WHERE Year >= 2023) AS matching_rows,
       count(*) FILTER (WHERE Year >= 2023) > 0 AS passed FROM fiscal_years
