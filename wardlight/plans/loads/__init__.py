"""Named queries that merge an incremental load into stored tables."""
