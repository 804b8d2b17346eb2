"""Standalone Gold queries that publish an extract to scratch space and read it back."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfmill.layers.gold import (
    WEB_CATALOG,
    publish_web_catalog,
    read_extract,
    run_gold,
)
from shelfmill.layers.jobs import GOLD, SILVER
from shelfmill.layers.silver import run_silver_from_sources
from shelfmill.operators.frames import create_literal_df
from shelfmill.plans import extracts
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import ALL_TABLES, CATALOG_SALES, WEB_SALES
from shelfmill.sources.scratch import new_scratch_path, temporary_folder


@contextmanager
def _temporary_silver_layer(
    spark: SparkSession, source_dir: str, specs: Iterable[TableSpec]
) -> Iterator[str]:
    with temporary_folder(spark, SILVER) as silver_dir:
        run_silver_from_sources(spark, source_dir, silver_dir, specs)
        yield silver_dir


def _publish_and_read(
    spark: SparkSession, source_dir: str, extract: extracts.ExtractSpec
) -> DataFrame:
    gold_dir = new_scratch_path(spark, GOLD)
    with _temporary_silver_layer(spark, source_dir, extract.inputs) as silver_dir:
        run_gold(spark, silver_dir, gold_dir, [extract])
    return read_extract(spark, gold_dir, extract.name)


def gold_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and verify the six extracts, reporting fact rows, rows written and control totals."""
    with (
        _temporary_silver_layer(spark, source_dir, ALL_TABLES) as silver_dir,
        temporary_folder(spark, GOLD) as gold_dir,
    ):
        manifests = run_gold(spark, silver_dir, gold_dir, verify=True)
    return create_literal_df(
        spark,
        [(m.name, m.rows_in, m.rows_out, Decimal(m.amount)) for m in manifests],
        "dataset string, fact_rows bigint, rows_written bigint, amount decimal(28,2)",
    )


def gold_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join store sales to date, item, customer, income band, address, store and returns."""
    return _publish_and_read(spark, source_dir, extracts.SALES)


def gold_sales_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``gold_sales`` columns with exactly one row per Silver line, so totals reconcile.

    ``gold_sales`` drops lines with current items or unmatched keys, and fans out on multiple
    matches. Here, unmatched lookups yield nulls and each customer's latest record is used. Returns
    are summed per line, so ``sr_return_quantity`` is a bigint and return amounts are decimal(28,2).
    """
    return _publish_and_read(spark, source_dir, extracts.SALES_COMPLETE)


def gold_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join store returns to date, item, customer, address, store, reason and original sale."""
    return _publish_and_read(spark, source_dir, extracts.RETURNS)


def gold_sales_web(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join web sales to dates, both customer roles, item, page, site, shipping and returns."""
    return _publish_and_read(spark, source_dir, extracts.SALES_WEB)


def gold_returns_web(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join web returns to date, item, both customer roles, page, reason and original sale."""
    return _publish_and_read(spark, source_dir, extracts.RETURNS_WEB)


def gold_sales_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join catalog sales to dates, both customer roles, item, call center, shipping and returns."""
    return _publish_and_read(spark, source_dir, extracts.SALES_CATALOG)


def gold_returns_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join catalog returns to date, item, both customer roles, shipping, reason and original sale."""
    return _publish_and_read(spark, source_dir, extracts.RETURNS_CATALOG)


def gold_web_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare web and catalog sales by billing customer and item."""
    gold_dir = new_scratch_path(spark, GOLD)
    with _temporary_silver_layer(
        spark, source_dir, [WEB_SALES, CATALOG_SALES]
    ) as silver_dir:
        publish_web_catalog(spark, silver_dir, gold_dir)
    return read_extract(spark, gold_dir, WEB_CATALOG)
