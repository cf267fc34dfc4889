"""Jobs that report on customer churn risk."""
