"""Shelfmill: a retail data lake on Spark, from raw Parquet to cleansed tables and extracts."""

__version__ = "0.1.0"
