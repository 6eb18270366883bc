"""Named queries that run streaming jobs to completion."""
