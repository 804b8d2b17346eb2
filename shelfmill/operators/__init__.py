"""Reusable DataFrame transformations that stay correct and well partitioned under data skew."""
