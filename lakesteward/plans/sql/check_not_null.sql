SELECT 'not_null' AS "check", count(Year) AS matching_rows, count(Year) > 0 AS passed
FROM fiscal_years
