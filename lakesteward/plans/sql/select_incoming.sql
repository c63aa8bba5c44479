SELECT name, size, time_created FROM lake_objects
WHERE starts_with(name, 'incoming/') AND suffix(name, '.pdf')
