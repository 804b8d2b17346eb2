"""Incremental loads that add a batch to an existing table instead of overwriting it."""
