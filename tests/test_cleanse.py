"""Tests for each Silver cleansing rule, using synthetic rows that violate it."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest

from shelfmill.operators.cleanse import Cleanser
from shelfmill.plans import tables
from shelfmill.plans.lake import Lake
from shelfmill.plans.spec import FillStrategy
from tests.support import (
    assert_same_rows,
    configured,
    make_raw_df,
    get_query_plan,
    collect_tuples,
)

MEAN_FILLED = replace(tables.STORE_SALES, fill=FillStrategy.MEAN)
# The JVM does not JIT-compile methods above this size, so they run many times slower.
MAX_JIT_METHOD_BYTES = 8000


def run_cleanser(spark, spec, *overrides):
    return Cleanser(make_raw_df(spark, spec, *overrides), spec).standardised()


def test_missing_measures_are_filled_before_sign_validation(spark):
    profits = [None, "N/A", "-N/A", "-0.004", "1e-1", "-0.005", "-3"]
    df = run_cleanser(
        spark, tables.STORE_SALES, *({"ss_net_profit": value} for value in profits)
    )
    assert_same_rows(df.select("ss_net_profit"), [(0,)] * 4 + [(Decimal("0.10"),)])


def test_only_validated_measures_and_required_keys_reject_rows(spark):
    valid_row = {"ss_net_paid": "-1", "ss_ticket_number": None}
    df = run_cleanser(
        spark,
        tables.STORE_SALES,
        valid_row,
        {"ss_promo_sk": None},
        {"ss_item_sk": " \t"},
    )
    assert_same_rows(df.select(*valid_row), [(-1, None)])
    assert run_cleanser(spark, tables.CATALOG_SALES, {"cs_quantity": "-2"}).count() == 1


def test_floating_point_keys_are_normalised_to_integer_strings(spark):
    raw_df = make_raw_df(spark, tables.REASON, {"r_reason_sk": "24508150"})
    double_key_df = raw_df.withColumn("r_reason_sk", raw_df.r_reason_sk.cast("double"))
    assert (
        Cleanser(double_key_df, tables.REASON).standardised().first().r_reason_sk
        == "24508150"
    )


def test_income_bounds_must_be_strictly_ordered_as_numbers(spark):
    bounds = [("9", "10"), ("10", "10"), ("11", "10"), (None, "10"), ("-5", "0")]
    overrides = (
        {"ib_lower_bound": low, "ib_upper_bound": high} for low, high in bounds
    )
    assert_same_rows(
        run_cleanser(spark, tables.INCOME_BAND, *overrides),
        [("1", 9, 10), ("1", -5, 0)],
    )


def test_current_items_are_dropped_by_default(spark):
    end_dates = ["2022-01-01", None, " ", "soon", "2021-12-31"]
    items = [
        {"i_item_sk": str(key), "i_rec_end_date": end_date, "i_size": "large"}
        for key, end_date in enumerate(end_dates)
    ]
    closed_df = run_cleanser(spark, tables.ITEM, *items)
    assert_same_rows(closed_df.select("i_item_sk", "i_size"), [("0", 0.0)])
    with_current_df = run_cleanser(spark, tables.ITEM_WITH_CURRENT, *items)
    assert_same_rows(
        with_current_df.select("i_item_sk", "i_size", "is_current"),
        [("0", "large", False), ("1", "large", True), ("2", "large", True)],
    )


def test_customer_deduplication_keeps_a_whole_row_regardless_of_input_order(spark):
    records = [
        {"c_first_name": "Ada", "c_last_name": "Zorn"},
        {"c_first_name": "Bo", "c_last_name": None},
        {"c_first_name": "Cy", "c_last_name": "Moved", "c_current_addr_sk": "2"},
    ]
    for ordered in (records, records[::-1]):
        names_df = run_cleanser(spark, tables.CUSTOMER, *ordered).select(
            "c_first_name", "c_last_name"
        )
        assert_same_rows(names_df, [("Bo", None), ("Cy", "Moved")])


def test_mean_imputation_uses_all_rows_and_rounds_by_type(spark):
    df = run_cleanser(
        spark,
        MEAN_FILLED,
        {
            "ss_quantity": "1",
            "ss_ext_tax": "0.01",
            "ss_coupon_amt": None,
            "ss_item_sk": None,
        },
        {
            "ss_quantity": "2",
            "ss_ext_tax": "0.02",
            "ss_coupon_amt": None,
            "ss_item_sk": None,
        },
        {"ss_quantity": None, "ss_ext_tax": None, "ss_coupon_amt": None},
    )
    imputed_df = df.select("ss_quantity", "ss_ext_tax", "ss_coupon_amt")
    assert_same_rows(imputed_df, [(1, Decimal("0.02"), 0)])


def test_rows_imputed_with_a_negative_mean_are_dropped(spark):
    profits = ["-9", "1", None, "unknown"]
    df = run_cleanser(
        spark, MEAN_FILLED, *({"ss_net_profit": value} for value in profits)
    )
    assert_same_rows(df.select("ss_net_profit"), [(1,)])


def test_rejected_rows_keep_raw_values_and_list_all_failed_columns(spark):
    invalid_row = {"ws_quantity": " -2 ", "ws_item_sk": None, "ws_coupon_amt": "-1"}
    rejected_df = Cleanser(
        make_raw_df(spark, tables.WEB_SALES, {}, invalid_row), tables.WEB_SALES
    ).rejected()
    assert_same_rows(
        rejected_df.select("ws_quantity", "load_date", "failed_columns"),
        [(" -2 ", "2022-01-02", "ws_coupon_amt,ws_item_sk,ws_quantity")],
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="reason lacks the columns r_reason_id"):
        Cleanser(
            make_raw_df(spark, tables.REASON, {}).drop("r_reason_id"), tables.REASON
        )


@pytest.mark.parametrize(
    "spec", [*tables.FACTS, tables.STORE], ids=lambda spec: spec.name
)
def test_cleansing_is_idempotent(spark, tiny_dir, spec):
    cleansed_df = Lake(spark, tiny_dir).silver(spec, "string")
    assert_same_rows(
        Cleanser(cleansed_df, spec).standardised(), collect_tuples(cleansed_df)
    )


def test_required_key_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, tiny_dir
):
    plan = get_query_plan(
        Lake(spark, tiny_dir).silver(tables.CATALOG_SALES).select("cs_net_paid")
    )
    assert "IsNotNull(cs_item_sk)" in plan
    assert "cs_coupon_amt" not in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("step", [Cleanser.standardised, Cleanser.rejected])
@pytest.mark.parametrize(
    "spec", [*tables.FACTS, tables.ITEM], ids=lambda spec: spec.name
)
def test_generated_code_stays_within_jit_limit(spark, tiny_dir, spec, step):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(step(Lake(spark, tiny_dir).cleanser(spec)), "codegen")
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
    assert max(method_sizes) <= MAX_JIT_METHOD_BYTES
