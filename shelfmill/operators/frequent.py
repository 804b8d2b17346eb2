"""Approximate detection of frequent values (heavy hitters)."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmill.operators.frames import summarise

# Per-task sketches are merged in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the rows, in one pass and fixed memory.

    Returns ``column_name``, ``value``, ``row_estimate`` and the estimated ``share``. All columns
    must have the same type. Nulls count as rows but are not reported. A frequent-items sketch
    bounds the error at a tenth of ``min_share`` of the rows, so no frequent value is missed and
    none below 0.8 * ``min_share`` is reported.
    """
    max_tracked = ceil(30 / min_share)
    top_k = ceil(2 / min_share)
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    sketches = summarise(
        df.selectExpr(
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        ),
        ["column_name", "merge_group"],
        sketch=f"approx_top_k_accumulate(value, {max_tracked})",
        row_count="count(*)",
    )
    merged = summarise(
        sketches,
        ["column_name"],
        leaders=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})",
        row_count="sum(row_count)",
    )
    return (
        merged.selectExpr(
            "column_name", "row_count", "inline(leaders) AS (value, row_estimate)"
        )
        .selectExpr(
            "column_name", "value", "row_estimate", "row_estimate / row_count AS share"
        )
        .filter(col("value").isNotNull() & (col("share") >= 0.9 * min_share))
    )
