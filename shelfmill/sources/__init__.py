"""I/O for raw Parquet, CSV, manifests, scratch space and incrementally maintained tables."""
