"""Business reports over the Silver tables.

Every report takes the raw ``source_dir`` and an optional ``silver_dir``. If ``silver_dir`` is set,
it reads the stored Silver layer; otherwise it cleanses only the required columns on the fly.
"""
