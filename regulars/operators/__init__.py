"""General-purpose distributed DataFrame operators for large and skewed data."""
