"""Structured Streaming jobs that update tables incrementally as files arrive.

Line items can arrive months late and must still be counted, so no job uses a watermark. To avoid
unbounded executor state, row-level state is stored in Parquet tables, from which each micro-batch
reads only the affected blocks. Every job can be stopped and restarted from the same checkpoint
without losing or duplicating rows.
"""
