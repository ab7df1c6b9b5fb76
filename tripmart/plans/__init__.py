"""Multi-step jobs that maintain the warehouse: full refreshes and incremental loads."""
