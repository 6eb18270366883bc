"""Named queries on length of stay."""
