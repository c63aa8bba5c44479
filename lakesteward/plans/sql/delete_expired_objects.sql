WITH rules(prefix, max_days) AS (VALUES ('incoming', 7), ('processed/pdfs', 365),
    ('processed/excel', 180), ('snapshots', 30)),
expired AS (SELECT r.prefix, o.name, o.time_created FROM lake_objects o JOIN rules r
    ON starts_with(o.name, r.prefix || '/')
   AND epoch_us(o.time_created) < 1706745600000000 - r.max_days * 86400000000)
SELECT name, 'deleted' AS status FROM expired
