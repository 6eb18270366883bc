"""Named queries for sampling, feature encoding, model training and scoring."""
