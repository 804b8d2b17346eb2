"""Helpers for reading landing folders as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmill.functions.text import bronze_schema
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec
from shelfmill.sources.csv_files import READ_OPTIONS

_STREAM_OPTIONS = {
    # Process a backlog in separately committed micro-batches of at most this many files.
    "maxFilesPerTrigger": 10_000,
    # Spark skips files this much older than the newest one. 10,000 years disables that cutoff.
    "maxFileAge": "3650000d",
}


def read_csv_stream(
    spark: SparkSession, folder: str, columns: Iterable[str]
) -> DataFrame:
    """Stream Bronze CSV files from a folder. Every header must match ``columns`` exactly."""
    reader = spark.readStream.options(**_STREAM_OPTIONS, **READ_OPTIONS)
    # External tools may also write files here, so trim whitespace on read.
    return reader.csv(
        folder,
        bronze_schema(columns),
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )


def read_source_stream(lake: Lake, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from a raw source."""
    return lake.sources.stream(spec.name, **_STREAM_OPTIONS)


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with a trigger interval such as ``"5 minutes"``.

    Without an interval, the query processes all available files and stops. ``checkpoint_path``
    must be a folder on shared storage and must always stay paired with the query's output.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
