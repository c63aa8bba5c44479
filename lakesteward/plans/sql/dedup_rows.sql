SELECT DISTINCT * FROM env_metrics
