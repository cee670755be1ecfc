"""Regression models on the wide table: training, scoring and attribution."""
