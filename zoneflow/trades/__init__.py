"""Stock transaction pipeline: broker CSV files to bronze and silver tables and reports."""
