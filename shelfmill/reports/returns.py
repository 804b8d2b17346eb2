"""Reports on return rates, return reasons and time to return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.reporting import ratio, total
from shelfmill.operators.frames import summarise
from shelfmill.plans.channels import (
    LINE_KEY,
    read_date_lookup,
    read_dated_sales,
    return_lines,
    union_sales_and_returns,
    with_event_date,
)
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import REASON


def item_return_rates(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Compute the ratio of returned units to sold units by channel and item.

    Only returns that match a sales line are counted, once each. The rate may exceed 1.
    """
    lines_df = summarise(
        union_sales_and_returns(Lake(spark, source_dir, silver_dir), dated=False),
        LINE_KEY,
        sold="sum(quantity)",
        returned="sum(return_quantity)",
    )
    item_totals_df = summarise(
        lines_df.filter("sold IS NOT NULL"),
        ["channel", "item_sk"],
        sold_quantity="sum(sold)",
        returned_quantity="coalesce(sum(returned) FILTER (WHERE order_number IS NOT NULL), 0)",
    )
    rate_expr = ratio("returned_quantity", "greatest(sold_quantity, 0)")
    return item_totals_df.selectExpr("*", f"{rate_expr} AS return_rate")


def return_reason_report(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Aggregate return lines, net loss and median days from sale to return by channel and reason.

    The median is exact. It uses a histogram of lag days, whose size is bounded by the date range.
    """
    lake = Lake(spark, source_dir, silver_dir)
    returns_df = summarise(
        with_event_date(return_lines(lake), read_date_lookup(lake), "returned"),
        [*LINE_KEY, "reason_sk", "returned_day"],
        lines="count(*)",
        loss="sum(net_loss)",
    )
    first_sales_df = summarise(
        read_dated_sales(lake), LINE_KEY, sold_day="min(sold_day)"
    )
    lag_histogram_df = summarise(
        returns_df.join(first_sales_df, list(LINE_KEY), "left"),
        ["channel", "reason_sk", "datediff(returned_day, sold_day) AS lag_days"],
        lines="sum(lines)",
        loss="sum(loss)",
    )
    measures = {
        "return_lines": "sum(lines)",
        "net_loss": total("loss"),
        "lag_count": "sum(if(lag_days IS NULL, 0, lines))",
        "median_lag_days": "percentile(lag_days, 0.5, lines)",
    }
    reasons_df = summarise(
        lake.silver(REASON),
        ["r_reason_sk AS reason_sk"],
        reason_desc="min(r_reason_desc)",
    )
    return (
        summarise(lag_histogram_df, ["channel", "reason_sk"], **measures)
        .join(lake.for_lookup(reasons_df, REASON), "reason_sk", "left")
        .selectExpr("channel", "reason_sk", "reason_desc", *measures)
    )
