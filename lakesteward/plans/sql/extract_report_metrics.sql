WITH plain AS (
  SELECT file_hash, page_no, page_id, lower(regexp_replace(text, '\s+', ' ', 'g')) AS text FROM report_pages),
pattern AS (
  SELECT '(?:^|[^\p{L}\p{N}])(' || string_agg(lower(label), '|' ORDER BY length(label) DESC)
         || ') ?(?:\(([^()]*)\) ?)?fy ?([0-9]{4}) ?: ?(not disclosed|[-+]?[0-9][0-9,]*(?:\.[0-9]+)?)(?: ?(ktco2e|gwh|billion))?' AS p
  FROM figure_labels),
found AS (
  SELECT file_hash, page_no, page_id, p, unnest(regexp_extract_all(text, p)) AS figure,
         generate_subscripts(regexp_extract_all(text, p), 1) AS place
  FROM plain, pattern),
parts AS (
  SELECT *, regexp_extract(figure, p, 1) AS stated, nullif(trim(regexp_extract(figure, p, 2)), '') AS item,
         regexp_extract(figure, p, 3)::BIGINT AS Year, regexp_extract(figure, p, 4) AS amount, regexp_extract(figure, p, 5) AS unit
  FROM found)
SELECT file_hash AS Hash, l.table_name, l.column_name, item, Year,
       arg_max(CASE WHEN amount = 'not disclosed' THEN -1
                    ELSE replace(amount, ',', '')::DOUBLE * CASE WHEN unit = '' THEN 1 ELSE 1000 END END,
               (page_no, page_id, place)) AS value
FROM parts JOIN figure_labels l ON lower(l.label) = stated
GROUP BY ALL
