"""Spark ML models that impute missing values in the published data or highlight records for review."""
