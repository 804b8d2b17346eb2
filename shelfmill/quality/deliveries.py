"""Timeliness and volume checks for the nightly feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lag,
    last,
    lead,
    lit,
    percentile,
    sqrt,
    struct,
    weekday,
    when,
)

from shelfmill.concurrency import run_concurrently
from shelfmill.operators.frames import summarise, union_all
from shelfmill.plans.channels import read_date_lookup, with_event_date
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import FACTS
from shelfmill.sources.scratch import materialised

_BASELINE_WEEKS = 8
_MIN_BASELINE_WEEKS = 4
# Outlier threshold, as a multiple of the feed's mean absolute deviation from its baseline.
_USUAL_GAPS = 5


def _read_raw_fact_dates(lake: Lake) -> DataFrame:
    """Read the ``load_date`` and the sale or return date key of every raw fact row."""

    def read_dates(fact: TableSpec) -> DataFrame:
        return lake.raw(fact).selectExpr(
            f"'{fact.name}' AS table_name",
            f"try_cast({fact.event_date_key} AS bigint) AS event_date_sk",
            "date(load_date) AS load_date",
        )

    return union_all(run_concurrently(lake.spark, read_dates, FACTS))


def load_lateness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the delay in days between event date and load date for each fact table.

    Use this to decide how long to wait for late-arriving data and how far back to backfill. Rows
    loaded before their event date count as ``early`` and are excluded from the exact percentiles.
    """
    lake = Lake(spark, source_dir)
    delay_counts_df = summarise(
        with_event_date(_read_raw_fact_dates(lake), read_date_lookup(lake), "event"),
        ["table_name", "datediff(load_date, event_day) AS delay"],
        lines="count(*)",
    )
    valid_delay_expr = "if(delay >= 0, delay, NULL)"
    return summarise(
        delay_counts_df,
        ["table_name"],
        line_count="sum(lines)",
        undated_count="sum(if(delay IS NULL, lines, 0))",
        early_count="sum(if(delay < 0, lines, 0))",
        over_a_week_count="sum(if(delay > 7, lines, 0))",
        median_days=f"percentile({valid_delay_expr}, 0.5, lines)",
        p99_days=f"percentile({valid_delay_expr}, 0.99, lines)",
        max_days=f"max({valid_delay_expr})",
    )


def _with_weekday_baseline(loads_df: DataFrame) -> DataFrame:
    """Add a rolling baseline (``habit``) per feed and weekday, null until enough loads exist."""
    weekday_window = Window.partitionBy("table_name", weekday("landed")).orderBy(
        "landed"
    )
    baseline_window = weekday_window.rowsBetween(1 - _BASELINE_WEEKS, 0)
    baseline = struct(
        percentile("lines", 0.5).over(baseline_window).alias("usual_count"),
        (percentile("pause", 0.5).over(baseline_window) == 7).alias("is_due"),
    )
    intervals_df = loads_df.withColumn(
        "pause", datediff("landed", lag("landed").over(weekday_window))
    )
    return intervals_df.withColumn(
        "habit", when(count("*").over(baseline_window) >= _MIN_BASELINE_WEEKS, baseline)
    )


def _fill_missing_load_dates(loads_df: DataFrame, as_of: date | None) -> DataFrame:
    """Fill date gaps in each feed up to ``as_of``. Added rows have null ``lines`` and ``habit``."""
    next_load_date = lead("landed").over(
        Window.partitionBy("table_name").orderBy("landed")
    )
    return (
        loads_df.withColumn("silent_until", coalesce(next_load_date - 1, lit(as_of)))
        .selectExpr("*", "explode(sequence(landed, silent_until)) AS load_date")
        .selectExpr(
            "table_name",
            "load_date",
            *(
                f"if(load_date = landed, {name}, NULL) AS {name}"
                for name in ("lines", "habit")
            ),
        )
    )


def delivery_volume_anomalies(
    spark: SparkSession, source_dir: str, factor: float = 2, as_of: date | None = None
) -> DataFrame:
    """Report the load dates on which a fact feed was ``missing``, ``low`` or ``high``.

    Each feed is checked up to ``as_of``, which defaults to the latest load date across all feeds.
    The baseline is the feed's previous eight loads on the same weekday, so outages do not lower
    it. A load is missing if no data arrived although the median interval of those loads is a week.
    It is low or high if its row count differs from their median by more than ``factor`` times and
    by far more than the mean deviation over the previous eight weeks. The window functions run
    on one row per feed and date.
    """
    fact_dates_df = _read_raw_fact_dates(Lake(spark, source_dir))
    daily_counts_df = materialised(
        summarise(
            fact_dates_df, ["table_name", "load_date AS landed"], lines="count(*)"
        )
    )
    as_of = as_of or daily_counts_df.selectExpr("max(landed)").first()[0]
    date_spine_df = _fill_missing_load_dates(
        _with_weekday_baseline(daily_counts_df.filter(col("landed") <= as_of)), as_of
    )

    weekday_window = Window.partitionBy("table_name", weekday("load_date")).orderBy(
        "load_date"
    )
    baseline = last("habit", ignorenulls=True).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trailing_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-7 * _BASELINE_WEEKS, -1)
    )
    actual_count = col("lines")
    expected_count = col("habit.usual_count")
    deviation = F.abs(actual_count - expected_count)
    # Apply a Poisson noise floor: even a stable feed's count varies by about its square root.
    is_outlier = deviation > _USUAL_GAPS * greatest(
        avg(deviation).over(trailing_window), sqrt(expected_count + 1)
    )
    anomaly_type = (
        when(actual_count.isNull() & col("habit.is_due"), "missing")
        .when(is_outlier & (actual_count * factor < expected_count), "low")
        .when(is_outlier & (actual_count > expected_count * factor), "high")
    )
    return (
        date_spine_df.withColumn("habit", baseline)
        .withColumns(
            {"row_count": coalesce(actual_count, lit(0)), "finding": anomaly_type}
        )
        .select("table_name", "load_date", "row_count", expected_count, "finding")
        .filter("finding IS NOT NULL")
    )
