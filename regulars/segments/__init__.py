"""Behavioural customer segmentation: model fitting, profiling and visualisation."""
