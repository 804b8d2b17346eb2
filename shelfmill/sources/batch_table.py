"""A Parquet table written in numbered batches, each of which can be overwritten."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.text import build_ddl
from shelfmill.operators.frames import create_literal_df
from shelfmill.sources.editions import new_edition
from shelfmill.sources.files import HadoopPath
from shelfmill.sources.receipts import observe_metrics

_COMPLETION_MARKER = "_complete"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table stored in ``batch_no=<n>/<partition_by>=<value>`` folders.

    Each batch has its own folder and is visible only once its completion marker exists.
    Overwriting a batch replaces all of its rows, even if they now fall into different partitions,
    and never affects other batches. The old rows stay readable until the new write completes.

    Attributes:
        columns: Mapping of column names to SQL types, including ``partition_by``.
    """

    spark: SparkSession
    folder: str
    columns: dict[str, str]
    partition_by: str | None = None

    def write(self, batch_no: int, df: DataFrame) -> int:
        """Add or overwrite a batch and return its row count."""
        return self._write_folder(self._batch(batch_no), df)

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is complete."""
        return self._marker(self._batch(batch_no)).exists()

    def batches(self) -> list[int]:
        """List the completed batch numbers in ascending order."""
        markers = HadoopPath(self.spark, self.folder).find(
            f"batch_no=*/{_COMPLETION_MARKER}"
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch_no=")) for marker in markers
        )

    def partitions(self, batch_no: int) -> list[str]:
        """List a batch's partition values as they appear in its folder names."""
        return HadoopPath(self.spark, self._batch(batch_no)).partition_values(
            self.partition_by
        )

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all completed ones) with a ``batch_no`` column."""
        columns = {**self.columns, "batch_no": "int"}
        folders = [
            self._batch(n) for n in (self.batches() if batches is None else batches)
        ]
        if not folders:
            return create_literal_df(self.spark, [], build_ddl(columns))
        reader = self.spark.read.schema(build_ddl(columns)).option(
            "basePath", self.folder
        )
        return reader.parquet(*folders).selectExpr(*columns)

    def _write_folder(self, folder: str, df: DataFrame) -> int:
        df = df.selectExpr(*self.columns)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", self.partition_by)
        df, observation = observe_metrics(df)
        is_overwrite = HadoopPath(self.spark, folder).exists()
        with (
            new_edition(self.spark, folder) if is_overwrite else nullcontext(folder)
        ) as target:
            df.write.parquet(target, partitionBy=self.partition_by)
            self._marker(target).touch()
        return observation.get["rows"]

    def _batch(self, batch_no: int) -> str:
        return f"{self.folder}/batch_no={batch_no}"

    def _marker(self, folder: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{folder}/{_COMPLETION_MARKER}")
