SELECT name, sha256(content) AS file_hash, time_created,
       (1706745600000000 - epoch_us(time_created)) // 86400000000 AS age_days
FROM lake_objects o
WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf')
  AND epoch_us(time_created) < 1706745600000000 - 7 * 86400000000
  AND NOT EXISTS (SELECT 1 FROM hash_ledger l WHERE l.file_hash = sha256(o.content))
