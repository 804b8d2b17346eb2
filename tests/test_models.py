"""Tests validating the models against brute-force results and held-out sales."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shelfmill.models.forecast import category_demand_forecast
from shelfmill.models.recommendations import (
    BROWSING_WEIGHT,
    item_recommendations,
    recommend,
)
from shelfmill.models.return_risk import return_risk_model, with_return_risk
from shelfmill.models.segments import customer_segments, with_segments
from shelfmill.operators.frames import create_literal_df
from tests.support import assert_same_rows, run_reference_query, collect_tuples

LINE_KEY = ["channel", "order_number", "item_sk"]


@pytest.fixture(scope="module")
def sales(rough_dir) -> pd.DataFrame:
    """Return sales lines with a non-null sale date, joined to their product ID and category."""
    lines = (
        run_reference_query(rough_dir, "sales_lines")
        .to_pandas()
        .dropna(subset="sold_day")
    )
    items = (
        run_reference_query(rough_dir, "bronze_item")
        .to_pandas()
        .dropna(subset="i_item_sk")
    )
    items["item_sk"] = items.i_item_sk.astype(int)
    return lines.merge(items[["item_sk", "i_item_id", "i_category"]], how="left")


def within_cluster_sum_of_squares(points: pd.DataFrame, labels) -> float:
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


@pytest.mark.parametrize("values", [[], [7, 7, 7], [-3, 0, 900, 900]])
def test_segmentation_handles_fewer_distinct_customers_than_segments(spark, values):
    df = create_literal_df(
        spark, [(value, 1) for value in values], "paid int, visits int"
    )
    result_df = with_segments(df, ["paid", "visits"], segments=5, seed=1)
    assert_same_rows(result_df, [(value, 1, int(value == 900)) for value in values])


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    "outcomes", [[], [False] * 3, [True] * 3, [True, False, False]]
)
def test_return_risk_scores_every_row_without_label_leakage(spark, outcomes):
    schema = "category string, discount double, returned boolean"
    train_df = create_literal_df(
        spark, [("toys", 0.1, label) for label in outcomes], schema
    )
    cases = [
        (category, 0.5, label)
        for category in ("toys", "new", None)
        for label in (True, False)
    ]
    risk_df = with_return_risk(
        train_df, create_literal_df(spark, cases, schema)
    ).select("risk")
    base_rate = sum(outcomes) / max(len(outcomes), 1)
    assert [risk for (risk,) in collect_tuples(risk_df)] == pytest.approx(
        [base_rate] * len(cases), abs=1e-3
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    categories = {
        f"p{n:03}": rng.choice(["food", "food", "toys", None]) for n in range(200)
    }
    products = list(categories)
    basket_sizes = [200, 196, 150, 70, *(rng.randint(1, 12) for _ in range(40))]
    purchases = [
        (c, p)
        for c, size in enumerate(basket_sizes)
        for p in rng.sample(products, size)
    ]

    product_counts = Counter(product for _, product in purchases)
    category_counts = Counter(categories[product] for _, product in purchases)
    baskets, expected = defaultdict(set), []
    for customer, product in purchases:
        baskets[customer].add(product)
    for customer, basket in baskets.items():
        category_affinity = Counter(categories[product] for product in basket)
        scores = {
            p: product_counts[p]
            * (
                category_affinity[c] / category_counts[c]
                + BROWSING_WEIGHT / len(purchases)
            )
            for p, c in categories.items()
            if p not in basket
        }
        top_products = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[
            :10
        ]
        expected += [
            (customer, rank, *entry) for rank, entry in enumerate(top_products, 1)
        ]

    result_df = recommend(
        create_literal_df(
            spark, purchases * 2, "customer_sk bigint, product_id string"
        ),
        create_literal_df(
            spark, categories.items(), "product_id string, category string"
        ),
        top=10,
    )
    assert_same_rows(result_df, expected)
