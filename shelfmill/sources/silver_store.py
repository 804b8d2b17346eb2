"""Silver layer storage, with one Parquet folder per table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.text import build_ddl
from shelfmill.operators.frames import create_literal_df
from shelfmill.operators.joins import estimate_hash_table_bytes
from shelfmill.plans.spec import TableSpec
from shelfmill.sources.files import HadoopPath
from shelfmill.sources.receipts import IncompleteOutput, Manifest, read_manifest


class SilverStore:
    """Reader for the fully written tables in a Silver folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._receipts: dict[str, Manifest | None] = {}
        self._opened: dict[str, DataFrame] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. If all of its loads were empty, it has no folder and returns no rows."""
        manifest = self._receipt(spec.name)
        if manifest is None:
            return create_literal_df(self._spark, [], build_ddl(spec.column_types))
        if missing := [name for name in spec.columns if name not in manifest.columns]:
            raise IncompleteOutput(
                f"the Silver table {spec.name} lacks {', '.join(missing)}"
            )
        if spec.name not in self._opened:
            reader = self._spark.read.schema(manifest.schema)
            self._opened[spec.name] = reader.parquet(f"{self._folder}/{spec.name}")
        return self._opened[spec.name]

    def row_count(self, name: str) -> int:
        manifest = self._receipt(name)
        return manifest.rows_out if manifest else 0

    def memory_size(self, name: str, columns: Sequence[str]) -> float:
        """Estimate the columns' maximum in-memory size in bytes from write-time statistics."""
        manifest = self._receipt(name)
        if manifest is None:
            return 0
        if manifest.text_bytes is None:
            return math.inf
        text_bytes = sum(manifest.text_bytes.get(column, 0) for column in columns)
        return estimate_hash_table_bytes(manifest.rows_out, len(columns), text_bytes)

    def note_empty_delivery(self, name: str) -> None:
        """Write a marker file that distinguishes an empty table from one that was never loaded."""
        self._empty_note(name).touch()

    def _empty_note(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/_{name}.empty")

    def _receipt(self, name: str) -> Manifest | None:
        if name not in self._receipts:
            folder = f"{self._folder}/{name}"
            manifest = read_manifest(self._spark, folder)
            if manifest is None and HadoopPath(self._spark, folder).exists():
                raise IncompleteOutput(
                    f"the Silver table in {folder} was not completely written"
                )
            if manifest is None and not self._empty_note(name).exists():
                raise IncompleteOutput(f"there is no Silver table in {folder}")
            self._receipts[name] = manifest
        return self._receipts[name]
