"""Approximate dashboard metrics from single-pass, fixed-memory sketches with known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmill.functions.reporting import month_label, total
from shelfmill.operators.frames import summarise
from shelfmill.operators.frequent import find_frequent_values
from shelfmill.plans.channels import (
    read_date_lookup,
    read_dated_sales,
    sales_lines,
    with_event_date,
)
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import STORE_SALES
from shelfmill.sources.raw import read_source

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_MONITORED_KEYS = ("ss_customer_sk", "ss_addr_sk", "ss_item_sk", "ss_store_sk")


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct customers and exact line counts by channel and month.

    Totals are labelled ``all``. They merge the monthly HyperLogLog sketches, so a customer is
    counted once per total and the lines are scanned only once.
    """
    lake = Lake(spark, source_dir, silver_dir)
    monthly_df = summarise(
        with_event_date(sales_lines(lake), read_date_lookup(lake), "sold"),
        ["channel", "trunc(sold_day, 'MM') AS month"],
        lines="count(*)",
        buyers=f"hll_sketch_agg(customer_sk, {_HLL_BITS})",
    )
    return (
        monthly_df.selectExpr("*", f"{month_label('month')} AS year_month")
        .cube("channel", "year_month")
        .agg(expr("sum(lines) AS line_count"), expr("hll_union_agg(buyers) AS buyers"))
        .selectExpr(
            "coalesce(channel, 'all') AS channel",
            "coalesce(year_month, 'all') AS year_month",
            "line_count",
            "hll_sketch_estimate(buyers) AS customer_estimate",
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value by channel and year."""
    sales_df = read_dated_sales(Lake(spark, source_dir, silver_dir)).filter(
        "order_number IS NOT NULL"
    )
    orders_df = summarise(
        sales_df,
        ["channel", "order_number"],
        sale_year="year(min(sold_day))",
        value=total("net_paid"),
    )
    return summarise(
        orders_df,
        ["channel", "sale_year"],
        order_count="count(*)",
        at=f"percentile_approx(value, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customer, address, item and store keys in at least ``share`` of raw store sales lines.

    These heavy hitters are often catch-all accounts that distort reports. There are no false
    negatives, but keys slightly below the threshold may be included.
    """
    keys_df = read_source(spark, source_dir, STORE_SALES.name).selectExpr(
        *(f"try_cast({key} AS bigint) AS {key}" for key in _MONITORED_KEYS)
    )
    heavy_hitters_df = find_frequent_values(keys_df, _MONITORED_KEYS, share)
    return heavy_hitters_df.selectExpr(
        "column_name", "value AS key_value", "row_estimate"
    )
