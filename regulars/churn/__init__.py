"""Churn prediction: training data, models, evaluation and risk reports."""
