"""Column expressions for strings, timestamps, paths and JSON."""
