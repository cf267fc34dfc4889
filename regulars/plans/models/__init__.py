"""Jobs that train, tune, evaluate and explain the churn models."""
