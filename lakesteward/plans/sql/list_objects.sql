SELECT name, size, time_created FROM lake_objects
