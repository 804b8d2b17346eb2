"""Data quality reports on source data, cleansing results and the expected impact of joins."""
