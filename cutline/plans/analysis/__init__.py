"""Descriptive analysis jobs: data quality checks, distributions, gaps and baselines."""
