"""Lake-wide management and monitoring of cursors, lineage, sources and the catalog."""
