"""Cleanse a stream into a Silver table by appending, deduplicating or upserting its rows."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from shelfmill.functions.layout import day_block
from shelfmill.functions.text import build_ddl
from shelfmill.loads.current import LatestRecordsTable
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import ensure_parallelism
from shelfmill.plans.spec import TableSpec
from shelfmill.sources.batch_history import BatchHistory
from shelfmill.streaming.feeds import start

_AUDIT_INTERVAL_SECONDS = 10

log = logging.getLogger(__name__)


class BatchAudit(NamedTuple):
    batch_id: int
    rows_read: int
    rows_dropped: int
    rows_written: int


def start_cleansing(
    stream_df: DataFrame,
    spec: TableSpec,
    folder: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the cleansed rows of each input file to a Parquet directory, exactly once."""
    row_count = count("*").alias("rows")
    cleansed_df = Cleanser(stream_df.observe("read", row_count), spec).standardised()
    writer = cleansed_df.observe("written", row_count).writeStream
    return start(writer.format("parquet").option("path", folder), checkpoint, every)


def read_cleansed(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read the committed rows from a directory written by ``start_cleansing``."""
    return spark.read.schema(build_ddl(spec.column_types)).parquet(folder)


def await_cleansing(query: StreamingQuery) -> list[BatchAudit]:
    """Wait for a cleansing query to terminate, logging micro-batch row counts while it runs."""
    audits: dict[int, BatchAudit] = {}
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_AUDIT_INTERVAL_SECONDS)
        for batch in query.recentProgress:
            if batch.numInputRows and batch.batchId not in audits:
                read, written = (
                    batch.observedMetrics[name].rows for name in ("read", "written")
                )
                audits[batch.batchId] = BatchAudit(
                    batch.batchId, read, read - written, written
                )
                log.info(
                    "batch %d: %d rows read, %d dropped, %d written",
                    *audits[batch.batchId],
                )
    return list(audits.values())


class DeduplicatedFactTable:
    """A Silver fact table that drops duplicate rows regardless of how late they arrive.

    The table itself serves as the deduplication state. Duplicates share a date key, so incoming
    rows are compared only with the stored blocks that cover their dates.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self._spec = spec
        day_number = f"coalesce(try_cast({spec.event_date_key} AS bigint), 0)"
        self._block = f"{day_block(day_number)} AS block"
        self._table = BatchHistory(
            spark, folder, {**spec.column_types, "block": "int"}, "block"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append rows not seen in earlier batches. Batch IDs start at 0; a replay is a no-op."""
        if self._table.has(batch_id):
            return
        cleansed_df = (
            Cleanser(ensure_parallelism(batch_df), self._spec)
            .standardised()
            .selectExpr("*", self._block)
        )
        new_df = cleansed_df.distinct()
        if batch_id:
            affected_blocks = [
                block
                for (block,) in batch_df.selectExpr(self._block).distinct().collect()
            ]
            new_df = new_df.subtract(self._table.before(batch_id, affected_blocks))
        written = self._table.write(batch_id, new_df)
        log.info("%s batch %d: %d new rows", self._spec.name, batch_id, written)

    def start(
        self, stream_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return start(stream_df.writeStream.foreachBatch(self.add), checkpoint, every)

    def read(self) -> DataFrame:
        return self._table.everything().selectExpr(*self._spec.columns)


def start_upsert_stream(
    stream_df: DataFrame,
    table: LatestRecordsTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a table of latest records. The merge is idempotent."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return start(writer, checkpoint, every)
