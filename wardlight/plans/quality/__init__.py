"""Named queries that audit and validate the data."""
