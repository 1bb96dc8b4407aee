"""Readers for raw feeds and writers for job outputs."""
