"""Named queries that ingest and clean delivered files."""
