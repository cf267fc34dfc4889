"""Jobs that prepare training data for the churn models."""
