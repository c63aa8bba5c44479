SELECT Hash, Year, Carbon_emissions, processed_at, load_seq,
       CAST(row_number() OVER (PARTITION BY Hash, Year ORDER BY processed_at DESC, load_seq DESC) AS INTEGER) AS rn
FROM env_metrics
