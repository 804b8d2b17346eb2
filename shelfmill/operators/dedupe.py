"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep, for each key, the row with the highest values in the ``order_by`` columns.

    Null is the lowest value. Ties are broken in the same way by all other columns, so the
    result depends on neither row order nor task retries. Spark turns the filter into a window
    group limit before the shuffle, so each task emits at most one row per key.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    sort_order = ", ".join(
        f"{name} DESC NULLS LAST" for name in (*order_by, *tiebreakers)
    )
    if not sort_order:
        return df.distinct()
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {sort_order})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
