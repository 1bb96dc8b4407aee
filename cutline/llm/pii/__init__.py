"""Weakly supervised PII detection and masking using only Spark built-in functions."""
