"""Standalone Silver queries that run a table's jobs in scratch space and return the output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmill.layers.bronze import run_bronze
from shelfmill.layers.jobs import BRONZE, SILVER
from shelfmill.layers.silver import run_silver, run_silver_from_sources
from shelfmill.operators.frames import create_literal_df, union_all
from shelfmill.plans import tables
from shelfmill.plans.spec import FillStrategy, TableSpec
from shelfmill.sources.receipts import Manifest
from shelfmill.sources.scratch import new_scratch_path, temporary_folder
from shelfmill.sources.silver_store import SilverStore

DEFAULT_FILE_LIMITS = {"catalog_sales": 3, "customer_demographics": 3, "item": 1}


def _run_bronze_and_silver(
    spark: SparkSession, source_dir: str, silver_dir: str, specs: Sequence[TableSpec]
) -> list[Manifest]:
    with temporary_folder(spark, BRONZE) as bronze_dir:
        run_bronze(spark, source_dir, bronze_dir, specs)
        return run_silver(spark, bronze_dir, silver_dir, specs)


def _build_silver_table(
    spark: SparkSession, source_dir: str, spec: TableSpec
) -> DataFrame:
    silver_dir = new_scratch_path(spark, SILVER)
    _run_bronze_and_silver(spark, source_dir, silver_dir, [spec])
    return SilverStore(spark, silver_dir).read(spec)


def silver_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest and standardise all tables, and report rows read, written and dropped per table."""
    with temporary_folder(spark, SILVER) as silver_dir:
        manifests = _run_bronze_and_silver(
            spark, source_dir, silver_dir, tables.ALL_TABLES
        )
    return create_literal_df(
        spark,
        [(m.name, m.rows_in, m.rows_out, m.rows_dropped) for m in manifests],
        "table_name string, rows_read bigint, rows_written bigint, rows_dropped bigint",
    )


def silver_compact_files(
    spark: SparkSession, source_dir: str, file_limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Write each table to a limited number of files, and report its file and row counts.

    Intended for consumers that cannot handle many files. The limit also sets the number of
    write tasks, so use a high limit, or none, for large tables.
    """
    limits = file_limits or DEFAULT_FILE_LIMITS
    specs = [
        replace(tables.TABLES[name], file_limit=limit) for name, limit in limits.items()
    ]
    silver_dir = new_scratch_path(spark, SILVER)
    run_silver_from_sources(spark, source_dir, silver_dir, specs)
    store = SilverStore(spark, silver_dir)

    def get_table_stats(spec: TableSpec) -> DataFrame:
        table_df = store.read(spec)
        return table_df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.file_limit} AS file_limit",
            f"{len(table_df.inputFiles())} AS file_count",
            "count(*) AS rows_written",
        )

    return union_all(map(get_table_stats, specs))


def silver_mean_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store sales lines with null measures imputed with the column mean instead of 0."""
    spec = replace(tables.STORE_SALES, fill=FillStrategy.MEAN)
    silver_dir = new_scratch_path(spark, SILVER)
    run_silver_from_sources(spark, source_dir, silver_dir, [spec])
    return SilverStore(spark, silver_dir).read(spec)


def silver_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load store sales lines with all eight keys and no negative measures except amounts paid."""
    return _build_silver_table(spark, source_dir, tables.STORE_SALES)


def silver_store_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load store returns with all eight keys and no negative measures."""
    return _build_silver_table(spark, source_dir, tables.STORE_RETURNS)


def silver_catalog_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load catalog sales lines with all fourteen required keys, allowing negative measures."""
    return _build_silver_table(spark, source_dir, tables.CATALOG_SALES)


def silver_catalog_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load catalog returns with all eleven required keys, allowing negative measures."""
    return _build_silver_table(spark, source_dir, tables.CATALOG_RETURNS)


def silver_web_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load web sales lines, parsed from strings, with required keys and no negative measures."""
    return _build_silver_table(spark, source_dir, tables.WEB_SALES)


def silver_web_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load web returns, parsed from strings, with required keys and no negative measures."""
    return _build_silver_table(spark, source_dir, tables.WEB_RETURNS)


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers with their date of birth, deduplicated on the six required keys."""
    return _build_silver_table(spark, source_dir, tables.CUSTOMER)


def silver_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load closed item versions with valid date ranges, required ids and no negative values."""
    return _build_silver_table(spark, source_dir, tables.ITEM)


def silver_item_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load item versions, including current ones, keeping sizes and units as strings."""
    return _build_silver_table(spark, source_dir, tables.ITEM_WITH_CURRENT)


def silver_customer_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the country, state and zip code (as a string) of addresses with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.CUSTOMER_ADDRESS)


def silver_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load date keys and their dates. Unparseable dates become null."""
    return _build_silver_table(spark, source_dir, tables.DATE_DIM)


def silver_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load stores with a non-null key, casting the zip code to an integer."""
    return _build_silver_table(spark, source_dir, tables.STORE)


def silver_call_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the code, name and location of call centers with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.CALL_CENTER)


def silver_catalog_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the code, department and catalog number of catalog pages with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.CATALOG_PAGE)


def silver_customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load demographic profiles with a non-null key, as six string columns."""
    return _build_silver_table(spark, source_dir, tables.CUSTOMER_DEMOGRAPHICS)


def silver_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the code and description of return reasons with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.REASON)


def silver_ship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the codes, type, carrier and terms of shipping modes with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.SHIP_MODE)


def silver_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the name and location of warehouses with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.WAREHOUSE)


def silver_web_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the code, URL and type of web pages with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.WEB_PAGE)


def silver_web_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the code, name and location of web sites with a non-null key."""
    return _build_silver_table(spark, source_dir, tables.WEB_SITE)


def silver_household_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load household-to-income-band mappings where both keys are non-null."""
    return _build_silver_table(spark, source_dir, tables.HOUSEHOLD_DEMOGRAPHICS)


def silver_income_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load income bands with a non-null key and a lower bound strictly below the upper bound."""
    return _build_silver_table(spark, source_dir, tables.INCOME_BAND)
