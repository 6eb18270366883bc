"""Named queries for longitudinal patient analysis."""
