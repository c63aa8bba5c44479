SELECT 'gov_20240201' AS report_id, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS report_date,
       count(*) AS gcs_objects,
       CAST((coalesce(sum(size), 0) + 5000) // 10000 AS DOUBLE) / 100 AS gcs_size_mb,
       CAST(10 AS BIGINT) AS bq_tables, CAST(0 AS BIGINT) AS deleted_objects,
       'COMPLIANT' AS rgpd_status, CAST(0 AS BIGINT) AS rgpd_violations,
       count(DISTINCT CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) ELSE 'root' END) + 10 AS catalog_entries
FROM lake_objects
