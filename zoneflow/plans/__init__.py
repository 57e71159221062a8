"""Incremental loads from date-partitioned folders, services and change feeds.

Each load processes all pending data in a fixed number of Spark jobs and commits its cursor last.
"""
