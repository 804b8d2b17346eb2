"""The batch layers: Bronze (CSV text), Silver (cleansed Parquet) and Gold (joined CSV extracts).

Each module provides jobs that write to caller-specified directories, plus standalone queries that
wrap those jobs, take only a source directory and write to scratch space.
"""
