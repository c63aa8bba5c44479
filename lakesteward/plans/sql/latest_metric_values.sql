SELECT Hash, Year, Carbon_emissions, processed_at, load_seq, revisions FROM (
  SELECT *, row_number() OVER (PARTITION BY Hash, Year ORDER BY processed_at DESC, load_seq DESC) AS rn,
         count(*) OVER (PARTITION BY Hash, Year) AS revisions
  FROM env_metrics WHERE Hash IS NOT NULL AND Year IS NOT NULL) WHERE rn = 1
