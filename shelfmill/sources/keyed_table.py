"""A Parquet table with one row per key, maintained through upserts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.text import build_ddl
from shelfmill.operators.dedupe import deduplicate_by_key
from shelfmill.operators.frames import create_literal_df
from shelfmill.sources.files import HadoopPath


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps, per ``key``, the row ranked highest by the ``greatest`` columns.

    Conflict resolution depends only on row values, so merges are idempotent and order-independent.
    Merges are copy-on-write: the affected blocks are written to a new folder, then a new version
    file listing every block's current folder is committed. Readers see the previous version until
    that commit, so a failed merge leaves the table intact. Concurrent merges into the same table
    are not supported.

    Attributes:
        columns: Mapping of column names to SQL types.
        block: A low-cardinality integer partition expression over the key, such as a
            ``key_block``. It must never change for an existing table.
    """

    spark: SparkSession
    folder: str
    columns: dict[str, str]
    key: tuple[str, ...]
    greatest: tuple[str, ...]
    block: str

    def read(self) -> DataFrame:
        _, blocks = self._current()
        return self._read_blocks(blocks.values())

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows by key. ``updates_df`` is evaluated more than once."""
        version, blocks = self._current()
        df = updates_df.selectExpr(*self.columns)
        merged_df = self._with_block(deduplicate_by_key(df, self.key, self.greatest))
        if blocks:
            affected_blocks = {
                block for (block,) in df.selectExpr(self.block).distinct().collect()
            }
            paths = [
                folder
                for block, folder in blocks.items()
                if int(block) in affected_blocks
            ]
            # Range partitioning suits both the merge and the file layout, so existing rows are
            # shuffled only once.
            keys = ["block", *self.key]
            union_df = merged_df.union(self._with_block(self._read_blocks(paths)))
            merged_df = deduplicate_by_key(
                union_df.repartitionByRange(*keys), keys, self.greatest
            )
        else:
            merged_df = merged_df.hint("rebalance", "block")
        relative_path = f"data/{version + 1}-{uuid.uuid4().hex}"
        folder = f"{self.folder}/{relative_path}"
        merged_df.write.parquet(folder, partitionBy="block")
        for block in HadoopPath(self.spark, folder).partition_values("block"):
            blocks[block] = f"{relative_path}/block={block}"
        HadoopPath(
            self.spark, f"{self.folder}/versions/{version + 1:010d}.json"
        ).create_json({"version": version + 1, "block": self.block, "blocks": blocks})

    def superseded(self) -> list[str]:
        """List block folders not referenced by the current version, for use by a retention job."""
        _, blocks = self._current()
        active_paths = set(blocks.values())
        all_paths = HadoopPath(self.spark, self.folder).find("data/*/block=*")
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-3:]) not in active_paths
        ]

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.block} AS block")

    def _current(self) -> tuple[int, dict[str, str]]:
        version_files = HadoopPath(self.spark, self.folder).find("versions/*.json")
        if not version_files:
            return 0, {}
        latest = HadoopPath(self.spark, version_files[-1]).read_json()
        if latest["block"] != self.block:
            raise ValueError(
                f"the table in {self.folder} is divided by {latest['block']}"
            )
        return latest["version"], latest["blocks"]

    def _read_blocks(self, block_paths: Iterable[str]) -> DataFrame:
        folders = [f"{self.folder}/{path}" for path in block_paths]
        if not folders:
            return create_literal_df(self.spark, [], build_ddl(self.columns))
        reader = self.spark.read.schema(build_ddl(self.columns))
        return reader.parquet(*folders, recursiveFileLookup=True)
