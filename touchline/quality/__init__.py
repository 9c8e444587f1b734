"""Declarative data quality checks and a report of their pass, warn or error status."""
