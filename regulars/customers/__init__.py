"""Per-customer metrics: lifetime value, churn, habits, cuisine preferences and the feature table."""
