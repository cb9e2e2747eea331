"""Regressors trained on Spark, and model selection utilities."""
