"""Exact running totals and order statistics, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfmill.operators.frames import summarise
from shelfmill.sources.scratch import materialised

_HISTOGRAM_BINS = 2048

Number = int | Decimal


def with_running_totals(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    sums: Mapping[str, str],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lagged values within groups of any size.

    ``sums`` and ``previous`` map new column names to expressions; those in ``sums`` must not be
    null. ``order`` is ascending and must be unique within a group, and ``group`` must not be null.

    Rows are split into range partitions of about equal size, so a skewed group spans many. Each
    partition is processed independently, then adjusted by its first group's carry-over from
    earlier partitions. That is at most one row per partition, which bounds the broadcast size.
    """
    previous = previous or {}
    # Range bounds are resampled on every execution, so materialise before using the result twice.
    partitioned = materialised(
        df.repartitionByRange(group, *order).withColumn("_range", spark_partition_id())
    )

    range_aggs = summarise(
        partitioned,
        [group, "_range"],
        **{name: F.sum(F.expr(expr)) for name, expr in sums.items()},
        **{
            name: max_by(F.expr(expr), struct(*order))
            for name, expr in previous.items()
        },
    )
    range_window = Window.partitionBy(group).orderBy("_range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = range_aggs.select(
        group,
        "_range",
        (row_number().over(range_window) > 1).alias("_continued"),
        *(F.sum(name).over(preceding_ranges).alias(name) for name in sums),
        *(lag(name).over(range_window).alias(name) for name in previous),
    ).filter("_continued")

    local_window = Window.partitionBy(group, "_range").orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = row_number().over(local_window) == 1
    output_columns = {
        name: F.sum(F.expr(expr)).over(running_window) + coalesce(name, lit(0))
        for name, expr in sums.items()
    } | {
        name: when(is_first, col(name)).otherwise(lag(F.expr(expr)).over(local_window))
        for name, expr in previous.items()
    }
    joined = partitioned.join(broadcast(carry_over), [group, "_range"], "left")
    return joined.withColumns(output_columns).select(*df.columns, *output_columns)


class _RankSearch(NamedTuple):
    """Search state for the ``rank``-th smallest value in the range ``[low, high]``."""

    rank: int
    low: Number
    high: Number

    def narrowed(self, bins: Sequence[Row]) -> _RankSearch:
        """Return the search narrowed to the bin that contains the target value."""
        if self.low == self.high:
            return self
        rank = self.rank
        for low, high, size in sorted(
            b for b in bins if self.low <= b.low <= self.high
        ):
            if rank <= size:
                return _RankSearch(rank, low, high)
            rank -= size
        raise ValueError("a rank exceeds the number of values")


def find_values_at_ranks(
    df: DataFrame, column: str, ranks: Sequence[int], low: Number, high: Number
) -> list[Number]:
    """Return the exact values at the given 1-based ranks of a column within ``[low, high]``.

    The data is never sorted. Each pass builds a fixed-size histogram and keeps only the bin that
    contains the rank, which resolves more than three digits of the value.
    """
    searches = [_RankSearch(rank, low, high) for rank in ranks]
    while unresolved_ranges := {(s.low, s.high) for s in searches if s.low < s.high}:
        bins = _compute_histograms(df, column, sorted(unresolved_ranges))
        searches = [search.narrowed(bins) for search in searches]
    return [search.low for search in searches]


def _compute_histograms(
    df: DataFrame, column: str, ranges: Sequence[tuple[Number, Number]]
) -> list[Row]:
    """Return ``low``, ``high`` and ``size`` for each non-empty bin of the disjoint ``ranges``."""
    value = col(column)
    bin_exprs = []
    for range_index, (low, high) in enumerate(ranges):
        fraction = (value - lit(Decimal(low))).cast("double") / float(high - low)
        bin_index = floor((2 * range_index + fraction) * _HISTOGRAM_BINS)
        bin_exprs.append(when(value.between(low, high), bin_index))
    binned = df.select(value.alias("value"), coalesce(*bin_exprs).alias("bin")).dropna()
    bins = summarise(
        binned, ["bin"], low="min(value)", high="max(value)", size="count(*)"
    )
    return bins.drop("bin").collect()
