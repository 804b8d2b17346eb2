"""Readers for the raw Parquet sources.

A source is resolved in the source folder as ``<name>.parquet`` (a file or a folder), then as
``<name>/*.parquet``. ``customer_dim`` is an alias for the customer source. The ten small
dimensions may instead be stacked in one table, ``small_dims``, with ``dim_name`` as the
discriminator column.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from shelfmill.sources.files import HadoopPath

_SOURCE_ALIASES = {"customer": ("customer_dim",)}

_STACKED_TABLE = "small_dims"
# Column prefix for each dimension that the stacked table may contain.
_STACKED_PREFIXES = {
    "call_center": "cc_",
    "catalog_page": "cp_",
    "customer_demographics": "cd_",
    "household_demographics": "hd_",
    "income_band": "ib_",
    "reason": "r_",
    "ship_mode": "sm_",
    "warehouse": "w_",
    "web_page": "wp_",
    "web_site": "web_",
}


class RawSources:
    """Thread-safe reader for a source folder that caches each source's path and file listing."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._entries: dict[str, str] = {}
        self._opened: dict[str, DataFrame] = {}
        self._opening = defaultdict(threading.Lock)

    def read(self, name: str) -> DataFrame:
        """Read all rows and columns of a source with their original data types."""
        entry = self._entry(name)
        return _extract_stacked_dimension(self._open(entry), entry, name)

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files containing a source."""
        return HadoopPath(self._spark, f"{self._folder}/{self._entry(name)}").size()

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read a source as a file stream, using the schema of its existing files."""
        entry = self._entry(name)
        path = f"{self._folder}/{entry}"
        if not HadoopPath(self._spark, path).is_folder():
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{self._folder}/{{{entry}}}"
        reader = self._spark.readStream.options(
            **_get_file_filter_options(entry), **options
        )
        return _extract_stacked_dimension(
            reader.schema(self._open(entry).schema).parquet(path), entry, name
        )

    def _entry(self, name: str) -> str:
        if name not in self._entries:
            self._entries[name] = self._search(name)
        return self._entries[name]

    def _search(self, name: str) -> str:
        stems = [*_SOURCE_ALIASES.get(name, ()), name]
        if name in _STACKED_PREFIXES:
            stems.append(_STACKED_TABLE)
        for stem in stems:
            for entry in (f"{stem}.parquet", stem):
                if HadoopPath(self._spark, f"{self._folder}/{entry}").exists():
                    return entry
        raise FileNotFoundError(f"there is no source {name} in {self._folder}")

    def _open(self, entry: str) -> DataFrame:
        with self._opening[entry]:
            if entry not in self._opened:
                reader = self._spark.read.options(**_get_file_filter_options(entry))
                self._opened[entry] = reader.parquet(f"{self._folder}/{entry}")
        return self._opened[entry]


def _get_file_filter_options(entry: str) -> dict[str, str]:
    """Return options that skip non-Parquet files in folders without a ``.parquet`` suffix."""
    return {} if entry.endswith(".parquet") else {"pathGlobFilter": "*.parquet"}


def _extract_stacked_dimension(df: DataFrame, entry: str, name: str) -> DataFrame:
    if not entry.startswith(_STACKED_TABLE):
        return df
    dim_columns = [
        column for column in df.columns if column.startswith(_STACKED_PREFIXES[name])
    ]
    return df.filter(f"dim_name = '{name}'").selectExpr(*dim_columns)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of one raw source."""
    return RawSources(spark, source_dir).read(name)
