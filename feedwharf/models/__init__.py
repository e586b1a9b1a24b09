"""Imputation and clustering models, all fitted on the full dataset with Spark."""
