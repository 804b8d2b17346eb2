"""Reconciliation of line counts and amounts across tables and layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmill.concurrency import run_concurrently
from shelfmill.functions.reporting import total
from shelfmill.operators.frames import summarise, union_all
from shelfmill.operators.joins import join_large_dimensions, join_broadcast_sides
from shelfmill.plans import extracts
from shelfmill.plans.channels import (
    CATALOG,
    LINE_KEY,
    STORE,
    WEB,
    union_sales_and_returns,
)
from shelfmill.plans.lake import Lake

_SALES_EXTRACTS = {
    STORE.name: extracts.SALES,
    CATALOG.name: extracts.SALES_CATALOG,
    WEB.name: extracts.SALES_WEB,
}


def _with_join_fanout(lake: Lake, extract: extracts.ExtractSpec) -> DataFrame:
    """Return each Silver line's key, ``amount`` and dimension join fan-out (``copies``).

    The fan-out is the product of the line's match counts across all dimensions. Joining the
    per-key counts computes it without building the extract or duplicating any rows.
    """
    line_key = extract.fact.line_key
    sides, match_count_exprs = [], []
    for side in extracts.build_dimension_sides(lake, extract, "bigint"):
        counts_df = summarise(side.rows, [side.key], **{f"{side.key}_rows": "count(*)"})
        sides.append(replace(side, rows=counts_df, how="left"))
        match_count_exprs.append(
            f"coalesce({side.key}_rows, {0 if side.how == 'inner' else 1})"
        )
    lines_df = join_large_dimensions(
        lake.silver(extract.fact), sides, line_key, extract.party_keys
    )
    return join_broadcast_sides(lines_df, sides).selectExpr(
        *line_key,
        f"{extract.control_amount} AS amount",
        f"{' * '.join(match_count_exprs)} AS copies",
    )


def _compute_cleansed_stage_totals(
    lake: Lake, extract: extracts.ExtractSpec
) -> DataFrame:
    """Compute line counts and revenue for the ``silver``, ``matched`` and ``gold`` stages."""
    line_key = extract.fact.line_key
    returns_df = (
        extracts.read_counterpart_lines(lake, extract, "bigint")
        .select(*line_key)
        .dropna()
    )
    line_totals_df = summarise(
        union_all(
            [
                _with_join_fanout(lake, extract),
                returns_df.selectExpr("*", "true AS is_return"),
            ]
        ),
        line_key,
        repeats="greatest(count(is_return), 1)",
        silver_lines="count(copies)",
        silver_paid="sum(amount)",
        matched_lines="count_if(copies > 0)",
        matched_paid="sum(amount) FILTER (WHERE copies > 0)",
        copied_lines="sum(copies)",
        copied_paid="sum(amount * copies)",
    )
    return _aggregate_stage_totals(
        line_totals_df,
        silver=("silver_lines", "silver_paid"),
        matched=("matched_lines", "matched_paid"),
        gold=("copied_lines * repeats", "copied_paid * repeats"),
    )


def _aggregate_stage_totals(df: DataFrame, **stages: tuple[str, str]) -> DataFrame:
    """Sum each stage's (line count, revenue) expressions and return one row per stage."""
    structs_sql = ", ".join(
        f"struct('{stage}' AS stage, coalesce(sum({count_expr}), 0) AS line_count, "
        f"{total(revenue_expr)} AS net_paid)"
        for stage, (count_expr, revenue_expr) in stages.items()
    )
    return df.selectExpr(f"inline(array({structs_sql}))")


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each channel's sales line count and revenue across four pipeline stages.

    The differences show rows dropped by cleansing (``raw`` to ``silver``), dropped by dimension
    joins (``silver`` to ``matched``) and added by duplicate keys (``matched`` to ``gold``).
    """
    lake = Lake(spark, source_dir)

    def reconcile_channel(channel: str) -> DataFrame:
        extract = _SALES_EXTRACTS[channel]
        raw_df = _aggregate_stage_totals(
            lake.cleanser(extract.fact).typed(), raw=("1", extract.control_amount)
        )
        return (
            _compute_cleansed_stage_totals(lake, extract)
            .union(raw_df)
            .selectExpr(f"'{channel}' AS channel", "*")
        )

    return union_all(run_concurrently(spark, reconcile_channel, _SALES_EXTRACTS))


def return_audit(
    spark: SparkSession, source_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Find order lines whose returns are inconsistent with their sales.

    ``finding`` is the first that applies: ``no_sale``, ``over_returned`` (more units returned
    than sold) or ``before_sale``.
    """
    lines_df = summarise(
        union_sales_and_returns(Lake(spark, source_dir, silver_dir)),
        LINE_KEY,
        sold_quantity="sum(quantity)",
        returned_quantity="sum(return_quantity)",
        too_early="min(returned_day) < min(sold_day)",
    )
    finding_expr = """
        CASE WHEN sold_quantity IS NULL THEN 'no_sale'
             WHEN returned_quantity > sold_quantity THEN 'over_returned'
             WHEN too_early THEN 'before_sale' END"""
    return (
        lines_df.filter("order_number IS NOT NULL AND returned_quantity IS NOT NULL")
        .selectExpr(
            *LINE_KEY,
            "sold_quantity",
            "returned_quantity",
            f"{finding_expr} AS finding",
        )
        .filter("finding IS NOT NULL")
    )
