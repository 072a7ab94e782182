"""Declarative data quality checks and reports on missing, duplicate, revised or invalid data."""
