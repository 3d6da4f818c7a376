"""Jobs over the service's tables: builders, quality checks, analytics, models, publishing."""
