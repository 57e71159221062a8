"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame, processes the available data and returns, so it can be scheduled
at any frequency. Watermarks are not used because late rows must never be dropped. All writes are
idempotent, so Spark can safely replay a micro-batch after a restart.
"""
