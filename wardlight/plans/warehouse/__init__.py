"""Named queries that build and validate the star schema."""
