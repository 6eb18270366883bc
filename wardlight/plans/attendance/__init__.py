"""Named queries that describe missed appointments."""
