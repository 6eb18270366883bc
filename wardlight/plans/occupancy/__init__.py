"""Named queries for bed occupancy and occupancy forecasts."""
