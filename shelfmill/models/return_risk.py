"""Predict the return probability of a sales line from its item category and discount."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, ln, try_divide

from shelfmill.functions.reporting import ratio
from shelfmill.functions.text import ascii_lower
from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import join_side
from shelfmill.plans.channels import LINE_KEY, build_item_side, union_sales_and_returns
from shelfmill.plans.lake import Lake
from shelfmill.sources.scratch import materialised

# Pseudo-count that smooths each category's return rate towards the overall rate.
_PRIOR_CASES = 20
# Light regularisation keeps the coefficients finite when a feature separates the classes perfectly.
_REG_PARAM = 1e-4


def _log_odds(rate: Column) -> Column:
    return ln(rate / (1 - rate))


def with_return_risk(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of ``returned`` given ``category`` and ``discount``.

    The model is a logistic regression on the category's smoothed log-odds and the discount. It
    is fitted on distinct examples weighted by their counts, which gives the same coefficients as
    fitting on every row but keeps the cost per iteration independent of sales volume.
    """
    example_counts = materialised(
        summarise(training_df, ["category", "discount", "returned"], cases="count(*)")
    )
    return_count = F.sum(col("cases") * col("returned").cast("int"))
    total_count = F.sum("cases")
    overall_rate = (
        example_counts.select(try_divide(return_count, total_count)).first()[0] or 0.0
    )
    if overall_rate in (0, 1):
        return scoring_df.withColumn("risk", lit(overall_rate))

    smoothed_rate = (return_count + _PRIOR_CASES * overall_rate) / (
        total_count + _PRIOR_CASES
    )
    category_log_odds = materialised(
        summarise(example_counts, ["category"], odds=_log_odds(smoothed_rate))
    )
    features = [coalesce("odds", _log_odds(lit(overall_rate))), col("discount")]
    examples = example_counts.join(category_log_odds, "category", "left").select(
        col("returned").cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
        "cases",
    )
    model = LogisticRegression(weightCol="cases", regParam=_REG_PARAM).fit(examples)

    # Score with a column expression to stay in whole-stage codegen and avoid a vector per row.
    terms = (
        weight * x for weight, x in zip(model.coefficients.toArray().tolist(), features)
    )
    risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return scoring_df.join(category_log_odds, "category", "left").select(
        *scoring_df.columns, risk.alias("risk")
    )


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    scored_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on the order lines sold before ``scored_from`` and score those sold on or after it.

    ``returned`` is the actual outcome of a scored line. It is included for model evaluation and
    does not affect the score.
    """
    lake = Lake(spark, source_dir, silver_dir)
    price_ratio = f"coalesce({ratio('max(sales_price)', 'max(list_price)')}, 1)"
    order_lines = summarise(
        union_sales_and_returns(lake),
        LINE_KEY,
        sold_day="min(sold_day)",
        returned="bool_or(NOT is_sale)",
        discount=f"rint(100 * least(greatest(1 - {price_ratio}, 0), 1)) / 100",
    ).filter("order_number IS NOT NULL AND sold_day IS NOT NULL")
    item_side = build_item_side(
        lake, f"{ascii_lower('i_category')} AS category", how="left"
    )
    order_lines = order_lines if item_side.small else materialised(order_lines)
    examples = materialised(
        join_side(order_lines, item_side, spread_by=["order_number"])
    )
    in_scoring_period = col("sold_day") >= scored_from
    scored = with_return_risk(
        examples.filter(~in_scoring_period), examples.filter(in_scoring_period)
    )
    return scored.select(*LINE_KEY, "returned", "risk")
