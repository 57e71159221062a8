"""Hourly electricity consumption by industry: bronze ingestion from a paginated API, quality checks and reports."""
