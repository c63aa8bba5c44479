WITH r AS (
  SELECT collection_name, company, file_hash, split_part(file_name, '_', 1) AS tok,
         CAST(make_timestamp(epoch_us(processed_at)) AS DATE) AS d
  FROM hash_ledger WHERE processed_at IS NOT NULL),
daily AS (SELECT collection_name, company, d, count(*) AS files, max(file_hash) AS mh
          FROM r GROUP BY collection_name, company, d),
firsts AS (SELECT collection_name, company, tok, min(d) AS d FROM r WHERE tok IS NOT NULL
           GROUP BY collection_name, company, tok),
fresh AS (SELECT collection_name, company, d, count(*) AS nt FROM firsts GROUP BY collection_name, company, d),
per AS (SELECT a.*, coalesce(b.nt, 0) AS nt FROM daily a
        LEFT JOIN fresh b ON a.collection_name = b.collection_name AND a.company IS NOT DISTINCT FROM b.company AND a.d = b.d),
v AS (SELECT collection_name, company,
             CAST(sum(files) OVER w AS BIGINT) AS total_files,
             CAST(sum(nt) OVER w AS BIGINT) AS total_companies,
             max(mh) OVER w AS last_hash,
             to_timestamp(epoch(CAST(d AS TIMESTAMP)) + 86400) AS valid_from
      FROM per
      WINDOW w AS (PARTITION BY collection_name, company ORDER BY d
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, lead(valid_from) OVER (PARTITION BY collection_name, company ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY collection_name, company ORDER BY valid_from) IS NULL AS is_current
FROM v
