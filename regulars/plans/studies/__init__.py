"""Jobs for churn model hyperparameter tuning and training experiments."""
