"""Named queries on the report archive."""
