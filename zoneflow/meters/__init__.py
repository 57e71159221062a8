"""Electricity meter pipeline: ingest from an account-based web service into readings, rollups and models."""
