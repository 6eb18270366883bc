"""Named queries for the key performance indicators."""
