"""Silver layer: cast types, fill nulls, validate and deduplicate each table, then write Parquet."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfmill.layers.bronze import (
    read_bronze_with_count,
    read_external_bronze_with_count,
)
from shelfmill.layers.jobs import SILVER, run_jobs
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import ensure_parallelism_and_count
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import ALL_TABLES
from shelfmill.sources.csv_files import Dialect
from shelfmill.sources.editions import new_edition
from shelfmill.sources.files import require_distinct_folders
from shelfmill.sources.raw import RawSources
from shelfmill.sources.receipts import (
    RunAttempt,
    IncompleteOutput,
    Manifest,
    observe_metrics,
    write_manifest,
)
from shelfmill.sources.scratch import temporary_folder
from shelfmill.sources.silver_store import SilverStore

log = logging.getLogger(__name__)


def load_table(
    source_df: DataFrame,
    rows_in: int,
    spec: TableSpec,
    silver_dir: str,
    attempt: RunAttempt | None = None,
    quarantine_dir: str | None = None,
) -> Manifest:
    """Cleanse ``source_df``, which must have ``rows_in`` rows, and overwrite its Silver table.

    The table is left unchanged if the load fails or the input is empty; empty input is not an
    error. If ``quarantine_dir`` is set, rows that fail validation are written there, per table.
    """
    spark = source_df.sparkSession
    attempt = attempt or RunAttempt()
    if rows_in == 0:
        log.warning(
            "silver %s: the delivery is empty, so the table stays as it was", spec.name
        )
        SilverStore(spark, silver_dir).note_empty_delivery(spec.name)
        return Manifest(SILVER, spec.name, spec.column_types, 0, 0, attempt)

    # The input count detects missing files. Observing it during the write requires no shuffle.
    input_df, observation = (
        observe_metrics(source_df) if spec.works_row_by_row else (source_df, None)
    )
    table_dir = f"{silver_dir}/{spec.name}"
    with new_edition(spark, table_dir) as staging_dir:
        rows_out, text_bytes = _write_with_metrics(
            Cleanser(input_df, spec).standardised(), spec, staging_dir
        )
        rows_read = observation.get["rows"] if observation else source_df.count()
        if rows_read != rows_in:
            raise IncompleteOutput(
                f"{rows_in} rows were delivered, but {rows_read} were read"
            )
        if quarantine_dir:
            with new_edition(
                spark, f"{quarantine_dir}/{spec.name}"
            ) as quarantine_staging_dir:
                Cleanser(source_df, spec).rejected().write.parquet(
                    quarantine_staging_dir
                )
        manifest = Manifest(
            SILVER,
            spec.name,
            spec.column_types,
            rows_in,
            rows_out,
            attempt,
            text_bytes=text_bytes,
        )
        write_manifest(spark, staging_dir, manifest)
    log.info(
        "silver %s: %d rows read, %d dropped, %d written to %s",
        spec.name,
        rows_in,
        manifest.rows_dropped,
        rows_out,
        table_dir,
    )
    return manifest


@contextmanager
def _limit_partitions(rows: DataFrame, file_limit: int | None) -> Iterator[DataFrame]:
    """Yield ``rows`` in ``file_limit`` partitions, or unchanged if there is no limit.

    Rows are first cleansed and staged at full parallelism. The few write tasks then only read
    compact Parquet, which is much smaller than the equivalent shuffle data. A shuffle is used
    only when there are too few staged part files to give every write task some rows.
    """
    if not file_limit:
        yield rows
        return
    spark = rows.sparkSession
    with temporary_folder(spark, "parts") as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        staged_df = spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
        coalesced_df = staged_df.coalesce(file_limit)
        num_nonempty = (
            coalesced_df.selectExpr("spark_partition_id()").distinct().count()
        )
        yield (
            coalesced_df
            if num_nonempty == file_limit
            else staged_df.repartition(file_limit)
        )


def _write_with_metrics(
    df: DataFrame, spec: TableSpec, folder: str
) -> tuple[int, dict[str, int] | None]:
    """Write Parquet to a new folder, collecting metrics during the write.

    Returns the row count and, for dimension tables, the size in bytes of each string column.
    Downstream jobs use these to decide whether the table can be broadcast.
    """
    string_cols = (
        [] if spec.is_fact else [name for name, dtype in df.dtypes if dtype == "string"]
    )
    with _limit_partitions(df, spec.file_limit) as out_df:
        out_df, observation = observe_metrics(
            out_df, **{name: f"sum(octet_length({name}))" for name in string_cols}
        )
        writer = (
            out_df.write.option("maxRecordsPerFile", 0)
            if spec.file_limit
            else out_df.write
        )
        writer.parquet(folder)
    metrics = observation.get
    return metrics["rows"], {name: metrics[name] or 0 for name in string_cols} or None


def run_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    tables: Iterable[TableSpec] = ALL_TABLES,
    attempt: RunAttempt | None = None,
    quarantine_dir: str | None = None,
    foreign: Dialect | None = None,
) -> list[Manifest]:
    """Standardise tables from an existing Bronze layer without modifying it.

    Folders without a manifest are accepted only if ``foreign`` specifies the CSV dialect of the
    external job that wrote them.
    """
    require_distinct_folders(spark, bronze_dir, silver_dir, quarantine_dir)

    def read_bronze_table(name: str) -> tuple[DataFrame, int]:
        if foreign:
            return read_external_bronze_with_count(spark, bronze_dir, name, foreign)
        return read_bronze_with_count(spark, bronze_dir, name)

    return _load_tables(
        spark,
        read_bronze_table,
        silver_dir,
        tables,
        attempt or RunAttempt(),
        quarantine_dir,
    )


def run_silver_from_sources(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str,
    tables: Iterable[TableSpec] = ALL_TABLES,
    attempt: RunAttempt | None = None,
    quarantine_dir: str | None = None,
) -> list[Manifest]:
    """Standardise tables directly from the raw Parquet sources.

    The result is the same as loading through Bronze. Use this when the CSV copy is not needed,
    since writing and parsing it costs more than all the cleansing.
    """
    require_distinct_folders(spark, source_dir, silver_dir, quarantine_dir)
    sources = RawSources(spark, source_dir)

    def read_raw_table(name: str) -> tuple[DataFrame, int]:
        return ensure_parallelism_and_count(sources.read(name))

    return _load_tables(
        spark,
        read_raw_table,
        silver_dir,
        tables,
        attempt or RunAttempt(),
        quarantine_dir,
    )


def _load_tables(
    spark: SparkSession,
    read_source: Callable[[str], tuple[DataFrame, int]],
    silver_dir: str,
    tables: Iterable[TableSpec],
    attempt: RunAttempt,
    quarantine_dir: str | None,
) -> list[Manifest]:
    def load(spec: TableSpec) -> Manifest:
        return load_table(
            *read_source(spec.source), spec, silver_dir, attempt, quarantine_dir
        )

    return run_jobs(spark, SILVER, load, tables)
