"""Tests for shuffle plans when item, customer and address tables are too large to broadcast."""

import pytest

from shelfmill.models import recommendations
from shelfmill.models.forecast import category_demand_forecast
from shelfmill.operators.joins import BROADCAST_SETTING, KeySalter
from shelfmill.plans.channels import build_item_side
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import CUSTOMER, CUSTOMER_ADDRESS, ITEM
from shelfmill.quality.reconciliation import layer_reconciliation
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    configured,
    get_shuffle_keys,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def only_checked_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_salt_bucket_count_scales_with_key_frequency(spark):
    keys_df = spark.range(3).toDF("key")
    hashes = dict(keys_df.selectExpr("key", "xxhash64(key)").collect())
    replicated_df = KeySalter("key", {hashes[0]: 0.5, hashes[1]: 0.05}).copy(keys_df)
    assert_same_rows(replicated_df.groupBy("key").count(), [(0, 32), (1, 4), (2, 1)])


def test_item_size_is_estimated_from_projected_columns(spark, sample_dir):
    with configured(spark, {BROADCAST_SETTING: "100000"}):
        lake = Lake(spark, sample_dir)
        assert not lake.is_small(ITEM, raw=True)
        assert build_item_side(lake, "i_category").small
        assert not build_item_side(lake, "repeat(i_item_desc, 10) AS description").small


def test_forecast_aggregates_to_daily_totals_before_join(spark, tiny_dir):
    expected = collect_tuples(category_demand_forecast(spark, tiny_dir))
    with configured(spark, NO_BROADCASTS):
        forecast_df = category_demand_forecast(spark, tiny_dir)
        shuffles = get_shuffle_keys(forecast_df)
        assert shuffles[shuffles.index(["item_sk"]) + 1] == ["item_sk", "sold_day"]
        assert_same_rows(forecast_df, expected)


def test_recommendations_broadcast_top_candidates_and_salt_sales_lines(
    spark, sample_dir, monkeypatch
):
    expected = collect_tuples(recommendations.item_recommendations(spark, sample_dir))
    with configured(spark, {BROADCAST_SETTING: "1000000"}):
        ranked_df = recommendations.item_recommendations(spark, sample_dir)
        assert [keys[0] for keys in get_shuffle_keys(ranked_df)] == ["customer_sk"] * 2

    captured_dfs = []
    original_materialised = recommendations.materialised
    monkeypatch.setattr(
        recommendations,
        "materialised",
        lambda df: captured_dfs.append(df) or original_materialised(df),
    )
    with configured(spark, NO_BROADCASTS):
        ranked_df = recommendations.item_recommendations(spark, sample_dir)
        shuffles = [
            keys for df in (*captured_dfs, ranked_df) for keys in get_shuffle_keys(df)
        ]
        assert_same_rows(ranked_df, expected)
    assert ["_salt", "item_sk"] in shuffles and ["_salt", "slot"] in shuffles
    assert ["item_sk"] not in shuffles and ["slot"] not in shuffles


def test_reconciliation_shuffles_each_fact_three_times(spark, tiny_dir, monkeypatch):
    large_dims = (ITEM, CUSTOMER, CUSTOMER_ADDRESS)
    monkeypatch.setattr(
        Lake, "memory_size", lambda _, spec, *args: 1e12 * (spec in large_dims)
    )
    shuffles = get_shuffle_keys(layer_reconciliation(spark, tiny_dir))
    for order_key, item_key in (
        ("ss_ticket_number", "ss_item_sk"),
        ("ws_order_number", "ws_item_sk"),
    ):
        last_index = shuffles.index([order_key, item_key])
        # Below the final shuffle, the plan lists the fact table's shuffles, then the item table's.
        assert shuffles[last_index + 1 : last_index + 4] == [
            ["_salt", "_combination"],
            *[["_salt", item_key]] * 2,
        ]
