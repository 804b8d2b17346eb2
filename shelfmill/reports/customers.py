"""Reports on customer value, channel usage and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from shelfmill.functions.reporting import TOTAL_TYPE, month_label, ratio, total
from shelfmill.operators.frames import summarise
from shelfmill.operators.ordering import with_running_totals, find_values_at_ranks
from shelfmill.plans.channels import (
    CHANNELS,
    STORE,
    read_dated_sales,
    union_sales_and_returns,
    sales_lines,
)
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import HOUSEHOLD_DEMOGRAPHICS, INCOME_BAND
from shelfmill.sources.scratch import materialised


def customer_value(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Summarise each buying customer's orders, spend, returns and recency across all channels.

    ``idle_days`` is the days from the customer's last sale to the latest sale of any customer.
    ``spend_quintile`` (1 to 5) is based on the share of customers who paid strictly less, so ties
    get the same quintile. It is derived from four exact cut-offs to avoid a global sort.
    """
    orders_df = summarise(
        union_sales_and_returns(Lake(spark, source_dir, silver_dir)),
        ["customer_sk", "channel", "if(is_sale, order_number, NULL) AS order_number"],
        net_paid="sum(net_paid)",
        return_amount="sum(return_amount)",
        first_day="min(sold_day)",
        last_day="max(sold_day)",
    )
    customers_df = summarise(
        orders_df,
        ["customer_sk"],
        order_count="count(order_number)",
        net_paid=f"CAST(sum(net_paid) AS {TOTAL_TYPE})",
        return_amount=total("return_amount"),
        first_day="min(first_day)",
        last_day="max(last_day)",
    )
    buyers_df = materialised(customers_df.filter("net_paid IS NOT NULL"))

    buyer_count, min_paid, max_paid, latest_day = buyers_df.selectExpr(
        "count(*)", "min(net_paid)", "max(net_paid)", "max(last_day)"
    ).first()
    ranks = (
        [(quintile * buyer_count + 4) // 5 for quintile in range(1, 5)]
        if buyer_count
        else []
    )
    cut_offs = find_values_at_ranks(buyers_df, "net_paid", ranks, min_paid, max_paid)
    above_cut_off_flags = (
        (col("net_paid") > cut_off).cast("int") for cut_off in cut_offs
    )
    return buyers_df.withColumns(
        {
            "idle_days": datediff(lit(latest_day), "last_day"),
            "spend_quintile": sum(above_cut_off_flags, lit(1)),
        }
    )


def channel_overlap(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Aggregate customer count and revenue by year and channel mix, such as ``catalog+web``."""
    used_channels_sql = ", ".join(
        f"if(bool_or(channel = '{name}'), '{name}', NULL)"
        for name in sorted(channel.name for channel in CHANNELS)
    )
    customers_df = summarise(
        read_dated_sales(Lake(spark, source_dir, silver_dir)),
        ["year(sold_day) AS sale_year", "customer_sk"],
        channel_mix=f"concat_ws('+', {used_channels_sql})",
        net_paid="sum(net_paid)",
    )
    return summarise(
        customers_df,
        ["sale_year", "channel_mix"],
        customer_count="count(*)",
        net_paid=total("net_paid"),
    )


def customer_purchase_sequence(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Number each customer's store tickets, with days since the previous one and running spend.

    The skewed walk-in account is included; numbering its tickets is distributed across tasks.
    """
    sales_df = read_dated_sales(Lake(spark, source_dir, silver_dir), [STORE])
    tickets_df = summarise(
        sales_df.filter("order_number IS NOT NULL"),
        ["customer_sk", "order_number AS ticket_number"],
        sold_day="min(sold_day)",
        net_paid=total("net_paid"),
    )
    return with_running_totals(
        tickets_df,
        group="customer_sk",
        order=["sold_day", "ticket_number"],
        sums={"visit_no": "1", "paid_so_far": "net_paid"},
        previous={"previous_day": "sold_day"},
    ).selectExpr(
        *tickets_df.columns,
        "visit_no",
        "datediff(sold_day, previous_day) AS gap_days",
        f"CAST(paid_so_far AS {TOTAL_TYPE}) AS running_net_paid",
    )


def cohort_retention(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    In both windows, each partition has at most one row per calendar month.
    """
    sales_df = read_dated_sales(Lake(spark, source_dir, silver_dir))
    active_df = sales_df.selectExpr(
        "customer_sk", "trunc(sold_day, 'MM') AS month"
    ).distinct()
    cohorts_df = summarise(
        active_df.selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_sk) AS first_month"
        ),
        ["first_month", "month"],
        active_count="count(*)",
    )
    months_since_expr = (
        "12 * (year(month) - year(first_month)) + month(month) - month(first_month)"
    )
    counts_df = cohorts_df.selectExpr(
        f"{month_label('first_month')} AS cohort_month",
        f"{months_since_expr} AS months_since",
        "active_count",
        "max(active_count) OVER (PARTITION BY first_month) AS cohort_size",
    )
    return counts_df.selectExpr(
        "*", f"{ratio('active_count', 'cohort_size')} AS retention"
    )


def income_band_spend(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Aggregate customer count, line count and revenue by channel and household income band.

    A household with several bands in the source is assigned its lowest valid band to avoid
    double counting. Lines without a band are grouped under null.
    """
    lake = Lake(spark, source_dir, silver_dir)
    bands_df = summarise(
        lake.silver(INCOME_BAND),
        ["ib_income_band_sk AS income_band_sk"],
        lower_bound="min(ib_lower_bound)",
        upper_bound="max(ib_upper_bound)",
    )
    bands_df = lake.for_lookup(bands_df, INCOME_BAND)
    households_df = lake.silver(HOUSEHOLD_DEMOGRAPHICS).toDF(
        "hdemo_sk", "income_band_sk"
    )
    lowest_bands_df = summarise(
        households_df.join(bands_df, "income_band_sk", "left_semi"),
        ["hdemo_sk"],
        income_band_sk="min(income_band_sk)",
    )
    sales_df = sales_lines(lake).join(
        lake.for_lookup(lowest_bands_df, HOUSEHOLD_DEMOGRAPHICS), "hdemo_sk", "left"
    )
    measures = {
        "customer_count": "count(DISTINCT customer_sk)",
        "line_count": "count(*)",
        "net_paid": total("net_paid"),
    }
    return (
        summarise(sales_df, ["channel", "income_band_sk"], **measures)
        .join(bands_df, "income_band_sk", "left")
        .selectExpr(
            "channel", "income_band_sk", "lower_bound", "upper_bound", *measures
        )
    )
