SELECT coalesce(m.name, s.name), CASE WHEN s.name IS NULL THEN 'gone' WHEN m.name IS NULL THEN 'unlisted' ELSE 'changed' END,
       m.size, s.size, m.time_created, s.time_created
FROM lake_objects m FULL JOIN store_listing s ON m.name = s.name
WHERE m.name IS NULL OR s.name IS NULL OR m.size IS DISTINCT FROM s.size OR m.time_created IS DISTINCT FROM s.time_created
