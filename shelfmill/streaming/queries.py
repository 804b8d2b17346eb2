"""Streaming entry points that process all available source files and return the output table.

If ``folder`` is set, the table and its checkpoint are persisted there, and later calls process
only new files. If ``every`` is set to a trigger interval such as ``"5 minutes"``, the call blocks
and keeps processing new files until the query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmill.loads.current import current_customers
from shelfmill.plans.channels import read_date_lookup
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import CUSTOMER, STORE_RETURNS, STORE_SALES, WEB_SALES
from shelfmill.sources.csv_files import read_csv
from shelfmill.sources.scratch import new_scratch_path
from shelfmill.streaming.feeds import read_csv_stream, read_source_stream
from shelfmill.streaming.return_matching import ReturnMatcher
from shelfmill.streaming.silver import (
    DeduplicatedFactTable,
    await_cleansing,
    read_cleansed,
    start_cleansing,
    start_upsert_stream,
)
from shelfmill.streaming.store_totals import DailyStoreTotals


def _get_table_and_checkpoint_paths(
    spark: SparkSession, folder: str | None
) -> tuple[str, str]:
    folder = folder or new_scratch_path(spark, "stream")
    return f"{folder}/table", f"{folder}/checkpoint"


def ingest_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each Bronze CSV file in ``landing_dir`` exactly once and return the Silver table.

    Every file must have the same header as the files present at startup.
    """
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(spark, folder)
    bronze_df = read_csv_stream(
        spark, landing_dir, read_csv(spark, landing_dir).columns
    )
    await_cleansing(
        start_cleansing(bronze_df, spec, table_path, checkpoint_path, every)
    )
    return read_cleansed(spark, spec, table_path)


def stream_daily_store_totals(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate line counts and revenue by store and day.

    Line items loaded more than 30 days late are counted separately.
    """
    lake = Lake(spark, source_dir)
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(spark, folder)
    totals = DailyStoreTotals(spark, table_path)
    sales = read_source_stream(lake, STORE_SALES)
    totals.start(
        sales, read_date_lookup(lake), checkpoint_path, every
    ).awaitTermination()
    return totals.read()


def stream_dedup_web_sales(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Cleanse and deduplicate web sales line items, no matter how late duplicates arrive."""
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(spark, folder)
    fact_table = DeduplicatedFactTable(spark, table_path, WEB_SALES)
    sales = read_source_stream(Lake(spark, source_dir), WEB_SALES)
    fact_table.start(sales, checkpoint_path, every).awaitTermination()
    return fact_table.read()


def stream_sale_return_match(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join store sales line items to their returns within 60 days, regardless of arrival order."""
    lake = Lake(spark, source_dir)
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(spark, folder)
    matcher = ReturnMatcher(spark, table_path)
    sales = read_source_stream(lake, STORE_SALES)
    returns = read_source_stream(lake, STORE_RETURNS)
    matcher.start(
        sales, returns, read_date_lookup(lake), checkpoint_path, every
    ).awaitTermination()
    return matcher.read()


def stream_customer_upsert(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert customer records and return each customer's latest address key, last name and email.

    The stored table retains all columns.
    """
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(spark, folder)
    customer_table = current_customers(spark, table_path)
    updates_df = read_source_stream(Lake(spark, source_dir), CUSTOMER)
    start_upsert_stream(
        updates_df, customer_table, checkpoint_path, every
    ).awaitTermination()
    return customer_table.read().select(
        "c_customer_sk",
        "c_current_addr_sk",
        "c_last_name",
        "c_email_address",
        "load_date",
    )
