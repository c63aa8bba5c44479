SELECT 'not_null_all' AS "check", count(*) FILTER (WHERE Year IS NULL) AS matching_rows,
       count(*) > 0 AND count(*) FILTER (WHERE Year IS NULL) = 0 AS passed FROM fiscal_years
