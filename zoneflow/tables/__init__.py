"""Tables stored as plain partitioned Parquet folders and written with Spark's built-in save modes.

Tables support neither concurrent writers nor snapshot isolation for readers.
"""
