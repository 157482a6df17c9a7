"""Models that impute values missing from the source data."""
