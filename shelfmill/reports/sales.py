"""Reports on revenue by channel, category, store and day, and on shipping delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, grouping_id, unix_date

from shelfmill.functions.reporting import TOTAL_TYPE, month_label, ratio, total
from shelfmill.layers.gold import read_extract
from shelfmill.layers.gold_queries import gold_sales
from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import join_unsalted
from shelfmill.plans import extracts
from shelfmill.plans.channels import (
    CATALOG,
    STORE,
    WEB,
    read_date_lookup,
    read_dated_sales,
    build_item_side,
    union_sales_and_returns,
    sales_lines,
    with_event_date,
)
from shelfmill.plans.lake import Lake


def channel_monthly_summary(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Aggregate sales, returns and net revenue by channel and month.

    Returns are attributed to the month of the return date. Lines without a known date are grouped
    under the month ``unknown``, so every line is counted exactly once.
    """
    daily_df = summarise(
        union_sales_and_returns(Lake(spark, source_dir, silver_dir)),
        ["channel", "is_sale", "coalesce(sold_day, returned_day) AS day"],
        lines="count(*)",
        net_paid="sum(net_paid)",
        net_profit="sum(net_profit)",
        return_amount="sum(return_amount)",
        net_loss="sum(net_loss)",
    )
    monthly_df = summarise(
        daily_df,
        ["channel", f"{month_label('day')} AS year_month"],
        sales_lines="sum(if(is_sale, lines, 0))",
        net_paid=total("net_paid"),
        net_profit=total("net_profit"),
        return_lines="sum(if(is_sale, 0, lines))",
        return_amount=total("return_amount"),
        net_loss=total("net_loss"),
    )
    return monthly_df.selectExpr(
        "*", f"CAST(net_paid - return_amount AS {TOTAL_TYPE}) AS net_revenue"
    )


def category_rollup(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Roll up revenue and margin by channel, category and class, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, and distinguishes a subtotal from a null category.
    Lines are pre-aggregated by item before the join to the item dimension.
    """
    lake = Lake(spark, source_dir, silver_dir)
    item_totals_df = summarise(
        sales_lines(lake),
        ["channel", "item_sk"],
        line_count="count(*)",
        quantity="sum(quantity)",
        net_paid="sum(net_paid)",
        net_profit="sum(net_profit)",
    )
    levels = ("channel", "i_category", "i_class")
    measures = {
        "line_count": "sum(line_count)",
        "quantity": "sum(quantity)",
        "net_paid": total("net_paid"),
        "net_profit": total("net_profit"),
        "margin": ratio("sum(net_profit)", "sum(net_paid)"),
    }
    return (
        join_unsalted(
            item_totals_df, build_item_side(lake, "i_category", "i_class", how="left")
        )
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            *(expr(measure).alias(name) for name, measure in measures.items()),
        )
        .selectExpr("depth", *levels, *measures)
    )


def top_items_per_store(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Return the ``top`` items by revenue for each store and year, with their revenue share.

    Totals are aggregated separately from the ranking, so each task shuffles only its local ``top``
    items per store. A single window for both would send all of a store's items to one task.
    """
    group_cols = ["store_sk", "sale_year"]
    revenue_df = summarise(
        read_dated_sales(Lake(spark, source_dir, silver_dir), [STORE]),
        ["store_sk", "year(sold_day) AS sale_year", "item_sk"],
        net_paid=total("net_paid"),
    )
    rank_expr = "row_number() OVER (PARTITION BY store_sk, sale_year ORDER BY net_paid DESC, item_sk)"
    top_items_df = revenue_df.selectExpr("*", f"{rank_expr} AS item_rank").filter(
        f"item_rank <= {top}"
    )
    return top_items_df.join(
        summarise(revenue_df, group_cols, store_paid="sum(net_paid)"), group_cols
    ).selectExpr(
        *group_cols,
        "item_rank",
        "item_sk",
        "net_paid",
        f"{ratio('net_paid', 'store_paid')} AS revenue_share",
    )


def store_daily_trend(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Compute daily store revenue, with a rolling 28-day total and the same weekday a year earlier.

    The windows run over daily totals, so a store has at most one row per calendar day.
    """
    daily_df = summarise(
        read_dated_sales(Lake(spark, source_dir, silver_dir), [STORE]),
        ["store_sk", "sold_day"],
        net_paid=total("net_paid"),
    )

    def sum_net_paid(start_offset: int, end_offset: int) -> Column:
        window = Window.partitionBy("store_sk").orderBy(unix_date("sold_day"))
        return (
            F.sum("net_paid")
            .over(window.rangeBetween(start_offset, end_offset))
            .cast(TOTAL_TYPE)
        )

    return daily_df.withColumns(
        {
            "net_paid_28d": sum_net_paid(-27, 0),
            "net_paid_year_ago": sum_net_paid(-364, -364),
        }
    )


def shipping_delay_report(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Summarise web and catalog shipping delays in calendar days, by warehouse and ship mode.

    Lines shipped before they were sold, or missing either date, are counted separately and
    excluded from ``mean_days``.
    """
    lake = Lake(spark, source_dir, silver_dir)
    dates_df = read_date_lookup(lake)
    sales_df = with_event_date(
        with_event_date(sales_lines(lake, [WEB, CATALOG]), dates_df, "sold"),
        dates_df,
        "ship",
    )
    return summarise(
        sales_df.selectExpr("*", "datediff(ship_day, sold_day) AS delay"),
        ["channel", "warehouse_sk", "ship_mode_sk"],
        unknown_count="count_if(delay IS NULL)",
        negative_count="count_if(delay < 0)",
        days_0_3="count_if(delay BETWEEN 0 AND 3)",
        days_4_7="count_if(delay BETWEEN 4 AND 7)",
        days_8_30="count_if(delay BETWEEN 8 AND 30)",
        days_over_30="count_if(delay > 30)",
        mean_days="avg(delay) FILTER (WHERE delay >= 0)",
    )


def extract_state_summary(
    spark: SparkSession, source_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Count the sales extract's customers, tickets, lines and returned lines by state and category.

    Reads the CSV in ``gold_dir`` as a reporting tool would, or publishes it first if no directory
    is given. All counts are distinct counts, so join fan-out does not inflate them.
    """
    if gold_dir:
        extract_df = read_extract(spark, gold_dir, extracts.SALES.name)
    else:
        extract_df = gold_sales(spark, source_dir)
    line_count_expr = "count(DISTINCT ss_ticket_number, ss_item_sk)"
    return summarise(
        extract_df,
        ["ca_state", "i_category"],
        customer_count="count(DISTINCT ss_customer_sk)",
        ticket_count="count(DISTINCT ss_ticket_number)",
        sold_lines=line_count_expr,
        returned_lines=f"{line_count_expr} FILTER (WHERE sr_returned_date_sk IS NOT NULL)",
    )
