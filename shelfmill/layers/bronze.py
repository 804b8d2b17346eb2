"""Bronze: ingest each raw source as CSV with headers, without applying business rules."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from shelfmill.functions.text import as_text, bronze_schema, build_ddl, quoted
from shelfmill.layers.jobs import BRONZE, run_jobs
from shelfmill.operators.frames import create_literal_df, ensure_parallelism_and_count
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import ALL_TABLES, ITEM, STORE_SALES
from shelfmill.sources.csv_files import (
    ROWS_PER_FILE,
    Dialect,
    get_compression_codec,
    read_csv,
    write_csv,
)
from shelfmill.sources.editions import new_edition
from shelfmill.sources.files import HadoopPath, require_distinct_folders
from shelfmill.sources.raw import RawSources
from shelfmill.sources.receipts import (
    OUTDATED_MARKER,
    RunAttempt,
    IncompleteOutput,
    Manifest,
    observe_metrics,
    mark_outdated,
    read_manifest,
    write_manifest,
)
from shelfmill.sources.scratch import new_scratch_path

# (row threshold, minimum file count) pairs. A tier applies to sources above its threshold.
FILE_TIERS = ((1_000_000, 5), (200_000, 3))
# The CSV files are not splittable, so limit each to this many bytes of source Parquet.
SOURCE_BYTES_PER_FILE = 32 * 1024 * 1024

log = logging.getLogger(__name__)


def file_tier(row_count: int) -> int:
    """Return the minimum number of output files for a source with ``row_count`` rows."""
    return next(
        (min_files for threshold, min_files in FILE_TIERS if row_count > threshold), 1
    )


def as_landed(rows: DataFrame) -> DataFrame:
    """Prepare columns for writing as Bronze CSV.

    The writer trims strings and formats exact numerics itself, which is cheaper than casting.
    """
    column_exprs = {
        quoted(column.name): (
            quoted(column.name) if _is_string_or_integral(column) else as_text(column)
        )
        for column in rows.schema
    }
    return rows.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def _is_string_or_integral(column: StructField) -> bool:
    if isinstance(column.dataType, DecimalType):
        # At a higher scale, the writer would use scientific notation for small values.
        return column.dataType.scale <= 6
    return isinstance(column.dataType, (StringType, IntegralType))


def write_bronze_table(
    rows: DataFrame,
    name: str,
    bronze_dir: str,
    attempt: RunAttempt | None = None,
    verify: bool = False,
    source_bytes: int = 0,
    compression: str = "none",
) -> Manifest:
    """Overwrite a Bronze table with ``rows``.

    The minimum file count is met by capping rows per file, so a large source needs no shuffle and
    its file count scales with its row count and ``source_bytes``. With ``verify``, the output is
    read back and counted instead of relying on write metrics.

    If the write fails, the previous files remain but are marked as outdated so that Silver does not
    mistake them for the new batch.
    """
    spark = rows.sparkSession
    folder = f"{bronze_dir}/{name}"
    columns = dict.fromkeys(rows.columns, "string")
    rows, rows_in = ensure_parallelism_and_count(rows)
    min_files = max(file_tier(rows_in), source_bytes / SOURCE_BYTES_PER_FILE)
    rows_per_file = min(ceil(max(rows_in, 1) / min_files), ROWS_PER_FILE)
    observed_df, observation = observe_metrics(as_landed(rows))
    mark_outdated(spark, folder)
    with new_edition(spark, folder) as staging_dir:
        write_csv(observed_df, staging_dir, rows_per_file, compression=compression)
        rows_out = (
            read_csv(spark, staging_dir, build_ddl(columns)).count()
            if verify
            else observation.get["rows"]
        )
        if rows_out != rows_in:
            raise IncompleteOutput(
                f"the draft of {folder} holds {rows_out} of {rows_in} rows"
            )
        manifest = Manifest(
            BRONZE, name, columns, rows_in, rows_out, attempt or RunAttempt()
        )
        write_manifest(spark, staging_dir, manifest)
    log.info("bronze %s: %d rows landed in %s", name, rows_out, folder)
    return manifest


def read_bronze_with_count(
    spark: SparkSession, bronze_dir: str, name: str
) -> tuple[DataFrame, int]:
    """Read a Bronze table as strings and return it with its row count. Requires a manifest."""
    folder = f"{bronze_dir}/{name}"
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise IncompleteOutput(
            f"there is no completely written Bronze table in {folder}"
        )
    return read_csv(spark, folder, bronze_schema(manifest.columns)), manifest.rows_out


def read_external_bronze_with_count(
    spark: SparkSession, bronze_dir: str, name: str, dialect: Dialect
) -> tuple[DataFrame, int]:
    """Like ``read_bronze_with_count``, but for plain CSV files written by an external job.

    Without a manifest, column names come from the header and the row count requires a scan. The
    folder is rejected if it contains Spark or Hadoop temporary files or is marked as outdated.
    """
    folder = f"{bronze_dir}/{name}"
    path = HadoopPath(spark, folder)
    if not path.exists() or any(map(path.find, ("_temporary", OUTDATED_MARKER))):
        raise IncompleteOutput(
            f"there is no completely written Bronze table in {folder}"
        )
    if read_manifest(spark, folder):
        return read_bronze_with_count(spark, bronze_dir, name)
    df = read_csv(spark, folder, dialect=dialect) if path.size() else spark.range(0)
    return df, df.count()


def run_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    tables: Iterable[TableSpec] = ALL_TABLES,
    attempt: RunAttempt | None = None,
    verify: bool = False,
) -> list[Manifest]:
    """Ingest the given tables into Bronze without modifying the source files."""
    require_distinct_folders(spark, source_dir, bronze_dir)
    sources = RawSources(spark, source_dir)
    attempt = attempt or RunAttempt()
    compression = get_compression_codec(spark)

    def ingest_table(spec: TableSpec) -> Manifest:
        df = sources.read(spec.name)
        size = sources.size(spec.name)
        return write_bronze_table(
            df, spec.name, bronze_dir, attempt, verify, size, compression
        )

    return run_jobs(spark, BRONZE, ingest_table, tables)


def bronze_ingest(
    spark: SparkSession, source_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Ingest each source and report its column count, rows read, rows read back and file tier."""
    manifests = run_bronze(
        spark, source_dir, bronze_dir or new_scratch_path(spark, BRONZE), verify=True
    )
    return create_literal_df(
        spark,
        [
            (m.name, len(m.columns), m.rows_in, m.rows_out, file_tier(m.rows_in))
            for m in manifests
        ],
        "table_name string, column_count int, rows_read bigint, rows_written bigint, file_tier int",
    )


def _ingest_and_read(
    spark: SparkSession, source_dir: str, spec: TableSpec
) -> DataFrame:
    bronze_dir = new_scratch_path(spark, BRONZE)
    run_bronze(spark, source_dir, bronze_dir, [spec])
    df, _ = read_bronze_with_count(spark, bronze_dir, spec.name)
    return df


def bronze_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest store sales and read them back as strings, preserving all rows and full precision."""
    return _ingest_and_read(spark, source_dir, STORE_SALES)


def bronze_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest items and read them back, preserving embedded quotes and line breaks."""
    return _ingest_and_read(spark, source_dir, ITEM)
