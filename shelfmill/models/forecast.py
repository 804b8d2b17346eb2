"""Daily demand forecasts per category, using trend, day-of-week and annual seasonality terms."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, sequence

from shelfmill.operators.frames import create_literal_df, summarise
from shelfmill.operators.joins import join_unsalted
from shelfmill.plans.channels import read_dated_sales, build_item_side
from shelfmill.plans.lake import Lake

_DAYS_PER_YEAR = 365.25


def _build_orthonormal_basis(training_days: int, horizon: int) -> np.ndarray:
    """Return one row per training and forecast day, with columns orthonormal over training days."""
    t = np.arange(training_days + horizon)
    annual_phase = 2 * np.pi * t / _DAYS_PER_YEAR
    design = np.column_stack(
        [np.eye(7)[t % 7], t, np.sin(annual_phase), np.cos(annual_phase)]
    )
    if training_days < design.shape[1]:
        raise ValueError(f"the fit needs at least {design.shape[1]} training days")
    r_factor = np.linalg.qr(design[:training_days], mode="r")
    return np.linalg.solve(r_factor.T, design.T).T


def forecast_daily(
    demand_df: DataFrame, first: date, last: date, horizon: int
) -> DataFrame:
    """Fit each ``series`` of ``day`` and ``units`` by least squares and forecast ``horizon`` days.

    Missing days from ``first`` to ``last`` count as zero demand. All series share the same days,
    so in an orthonormal basis their coefficients reduce to sums. A single aggregation therefore
    fits any number of series, without having to fill in the missing days.
    """
    training_days = (last - first).days + 1
    basis = _build_orthonormal_basis(training_days, horizon).tolist()
    basis_df = create_literal_df(
        demand_df.sparkSession,
        [
            (first + timedelta(days=n), n >= training_days, terms)
            for n, terms in enumerate(basis)
        ],
        "day date, is_ahead boolean, terms array<double>",
    )
    term_indices = range(len(basis[0]))
    coefficients_df = summarise(
        demand_df.join(broadcast(basis_df.filter("NOT is_ahead")), "day"),
        ["series"],
        squares="sum(pow(units, 2))",
        **{f"weight_{i}": f"sum(units * terms[{i}])" for i in term_indices},
    )

    future_days = sequence(
        lit(last + timedelta(days=1)), lit(last + timedelta(days=horizon))
    )
    forecast_expr = " + ".join(f"weight_{i} * terms[{i}]" for i in term_indices)
    explained_squares = " + ".join(f"pow(weight_{i}, 2)" for i in term_indices)
    return (
        coefficients_df.withColumn("day", explode(future_days))
        .join(broadcast(basis_df.filter("is_ahead")), "day")
        .selectExpr(
            "series",
            "day AS forecast_day",
            f"{forecast_expr} AS forecast",
            f"sqrt(greatest(squares - ({explained_squares}), 0) / {training_days}) AS train_rmse",
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    first: date = date(2021, 1, 1),
    last: date = date(2023, 12, 31),
    horizon: int = 28,
) -> DataFrame:
    """Forecast daily units per category across all channels for ``horizon`` days after ``last``."""
    lake = Lake(spark, source_dir, silver_dir)
    sales_df = read_dated_sales(lake)
    category_side = build_item_side(lake, "i_category")
    if not category_side.small:
        # Pre-aggregate to limit join skew: even a best-selling item has only one row per day.
        sales_df = summarise(
            sales_df, ["item_sk", "sold_day"], quantity="sum(quantity)"
        )
    demand_df = summarise(
        join_unsalted(sales_df, category_side).filter("i_category IS NOT NULL"),
        ["i_category AS series", "sold_day AS day"],
        units="sum(quantity)",
    )
    return forecast_daily(demand_df, first, last, horizon).withColumnRenamed(
        "series", "i_category"
    )
