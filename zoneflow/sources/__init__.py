"""Sources that read landing zone files or fetch time windows from services on the executors."""
