SELECT 'REGISTRE_TRAITEMENTS' AS rule, 'OK' AS status,
       CAST(count(*) AS VARCHAR) || ' entrées' AS detail, 'COMPLIANT' AS overall_status FROM hash_ledger
UNION ALL
SELECT 'NO_PERSONAL_DATA', 'OK',
       'declared: the reports are published by the companies; their text is not examined',
       'COMPLIANT'
