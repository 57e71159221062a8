"""Incremental loading of a data lake's landing, bronze and silver zones with PySpark."""

__version__ = "0.1.0"
