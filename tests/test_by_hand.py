"""Tests for extracts and reports on small inline datasets with hand-computed expected results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmill.catalog import QUERIES
from shelfmill.plans.tables import ALL_TABLES
from tests.support import assert_same_rows, make_valid_row

# Dates for date keys 1 to 5. Key 6 has an unparseable date, and date_dim has no other keys.
JAN_1, JAN_28, JAN_29, DEC_31, NEXT_MARCH = DAYS = (
    date(2022, 1, 1),
    date(2022, 1, 28),
    date(2022, 1, 29),
    date(2022, 12, 31),
    date(2023, 3, 1),
)
DEFAULT_TABLES = {
    "date_dim": ("date_sk date", *enumerate([*DAYS, "soon"], 1)),
    "income_band": ("upper_bound", (9,)),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes each table as unprefixed column names followed by rows.

    Omitted non-date columns default to 1. Unless listed in ``DEFAULT_TABLES``, omitted fact tables
    are empty and omitted dimension tables have one row.
    """

    def run_query(name, **tables):
        for spec in ALL_TABLES:
            default_table = ("",) if spec.is_fact else ("", ())
            header, *rows = (DEFAULT_TABLES | tables).get(spec.name, default_table)
            valid_row = make_valid_row(spec)
            prefixed_names = {
                column.split("_", 1)[1]: column for column in reversed(valid_row)
            }
            columns = [
                prefixed_names.get(short_name, short_name)
                for short_name in header.split()
            ]
            assert set(columns) <= set(valid_row)
            string_rows = (
                [None if value is None else str(value) for value in row] for row in rows
            )
            records = [
                valid_row | dict(zip(columns, row, strict=True)) for row in string_rows
            ]
            table = pa.Table.from_pylist(
                records, pa.schema(dict.fromkeys(valid_row, pa.string()))
            )
            load_dates = table["load_date"].cast(pa.date32())
            table = table.drop_columns("load_date").append_column(
                "load_date", load_dates
            )
            pq.write_table(table, tmp_path / f"{spec.name}.parquet")
        return QUERIES[name](spark, str(tmp_path))

    return run_query


CHANNELS = [
    ("", "store", "ticket_number", "s"),
    ("_web", "web", "order_number", "w"),
    ("_catalog", "catalog", "order_number", "c"),
]


@pytest.mark.parametrize(("suffix", "channel", "number", "letter"), CHANNELS)
def test_sales_fan_out_on_returns_and_require_matching_item(
    run, suffix, channel, number, letter
):
    tables = {
        f"{channel}_sales": (
            f"{number} item_sk quantity",
            (1, 1, 5),
            (2, 1, 6),
            (None, 1, 7),
            (1, 9, 8),
        ),
        f"{channel}_returns": (f"{number} return_quantity", (1, 2), (1, 3), (None, 4)),
    }
    df = run(f"gold_sales{suffix}", **tables)
    # Only the catalog channel requires a non-null order number.
    null_order_rows = [] if channel == "catalog" else [(7, None, JAN_1)]
    assert_same_rows(
        df.select(f"{letter}s_quantity", f"{letter}r_return_quantity", "sold_date"),
        [(5, 2, JAN_1), (5, 3, JAN_1), (6, None, JAN_1), *null_order_rows],
    )


@pytest.mark.parametrize(("suffix", "channel", "number", "letter"), CHANNELS)
def test_returns_fan_out_on_duplicate_reason_key_and_allow_missing_sale(
    run, suffix, channel, number, letter
):
    tables = {
        f"{channel}_sales": (f"{number} quantity", (1, 5)),
        f"{channel}_returns": (
            f"{number} reason_sk return_quantity",
            (1, 2, 2),
            (3, 1, 3),
            (1, 9, 4),
        ),
        "reason": ("reason_sk reason_desc", (1, "late"), (2, "torn"), (2, "Torn")),
    }
    df = run(f"gold_returns{suffix}", **tables)
    assert_same_rows(
        df.select(f"{letter}r_return_quantity", "r_reason_desc", f"{letter}s_quantity"),
        [(2, "torn", 5), (2, "Torn", 5), (3, "late", None)],
    )


def test_complete_sales_use_current_items_and_latest_customer_record(run):
    df = run(
        "gold_sales_complete",
        store_sales=("ticket_number customer_sk", (1, 1), (2, 2), (3, 3)),
        store_returns=("return_quantity", (2,), (3,)),
        item=("item_id rec_end_date", ("current", None)),
        customer=(
            "customer_sk first_sales_date_sk load_date last_name",
            (1, 9, DEC_31, "Zed"),
            (1, 10, JAN_1, "Abe"),
            (2, 1, JAN_1, "Zed"),
            (2, 1, DEC_31, "Bea"),
        ),
    )
    assert_same_rows(
        df.select("i_item_id", "c_last_name", "sr_return_quantity"),
        [("current", "Abe", 5), ("current", "Bea", None), ("current", None, None)],
    )


def test_web_catalog_has_nulls_for_missing_channel(run):
    columns = "bill_customer_sk quantity net_paid"
    df = run(
        "gold_web_catalog",
        web_sales=(columns, (1, 2, 10), (1, 3, 20)),
        catalog_sales=(columns, (1, 4, 40), (1, 4, 40), (2, -1, -5)),
    )
    assert_same_rows(
        df, [("1", "1", 2, 5, 30, 2, 8, 80), ("2", "1", None, None, None, 1, -1, -5)]
    )


def test_monthly_summary_groups_returns_by_return_month(run):
    df = run(
        "channel_monthly_summary",
        store_sales=("sold_date_sk net_paid", (1, 10), (3, 20), (6, 5), (99, 2)),
        store_returns=("returned_date_sk return_amt", (4, 7)),
    )
    assert_same_rows(
        df,
        [
            ("store", "2022-01", 2, 30, 2, 0, 0, 0, 30),
            ("store", "2022-12", 0, 0, 0, 1, 7, 1, -7),
            ("store", "unknown", 2, 7, 2, 0, 0, 0, 7),
        ],
    )


def test_rollup_distinguishes_null_category_from_subtotal(run):
    df = run(
        "category_rollup",
        catalog_sales=("item_sk net_paid net_profit", (1, 8, 2), (9, 0, -1)),
    )
    assert_same_rows(
        df.select("depth", "channel", "i_category", "i_class", "line_count", "margin"),
        [
            (3, "catalog", "1", "1", 1, 0.25),
            (3, "catalog", None, None, 1, None),
            (2, "catalog", "1", None, 1, 0.25),
            (2, "catalog", None, None, 1, None),
            (1, "catalog", None, None, 2, 0.125),
            (0, None, None, None, 2, 0.125),
        ],
    )


def test_top_items_break_ties_by_lowest_item_key(run):
    df = run("top_items_per_store", store_sales=("item_sk", *zip([*range(1, 13), 12])))
    assert_same_rows(
        df.select("item_rank", "item_sk", "revenue_share"),
        [(1, 12, 2 / 13), *((item + 1, item, 1 / 13) for item in range(1, 10))],
    )


def test_daily_trend_windows_use_calendar_days(run):
    df = run(
        "store_daily_trend",
        store_sales=("sold_date_sk net_paid", (1, 1), (2, 2), (3, 4), (4, 8)),
    )
    assert_same_rows(
        df.drop("store_sk"),
        [
            (JAN_1, 1, 1, None),
            (JAN_28, 2, 3, None),
            (JAN_29, 4, 6, None),
            (DEC_31, 8, 8, 1),
        ],
    )


def test_shipping_delays_use_dates_not_surrogate_keys(run):
    sales = ("sold_date_sk ship_date_sk", (1, 1), (1, 2), (3, 4), (2, 1), (1, 6))
    assert_same_rows(
        run("shipping_delay_report", web_sales=sales),
        [("web", 1, 1, 1, 1, 1, 0, 1, 1, 121.0)],
    )


def test_state_summary_ignores_duplicate_rows(run):
    df = run(
        "extract_state_summary",
        store_sales=("ticket_number", (1,), (1,), (2,), (None,)),
        store_returns=("ticket_number", (1,), (1,)),
        customer_address=("state", ("OH",), ("oh",)),
    )
    assert_same_rows(df, [("OH", "1", 1, 2, 2, 1), ("oh", "1", 1, 2, 2, 1)])


def test_return_rates_count_each_return_once_and_require_matching_sale(run):
    df = run(
        "item_return_rates",
        store_sales=("ticket_number quantity", (1, 2), (1, 2), (None, 4)),
        store_returns=("ticket_number return_quantity", (1, 10), (2, 5), (None, 5)),
        catalog_sales=("quantity", (-1,)),
    )
    assert_same_rows(df, [("store", 1, 8, 10, 1.25), ("catalog", 1, -1, 0, None)])


def test_return_lag_uses_earliest_sale_and_interpolated_median(run):
    df = run(
        "return_reason_report",
        store_sales=("sold_date_sk", (2,), (4,)),
        store_returns=("returned_date_sk", (1,), (2,), (3,), (4,), (6,)),
        reason=("reason_desc", ("late",), ("Torn",), (None,)),
    )
    assert_same_rows(df, [("store", 1, "Torn", 5, 5, 4, 0.5)])


def test_customers_with_equal_spend_share_a_quintile(run):
    columns = "customer_sk ticket_number sold_date_sk net_paid"
    df = run(
        "customer_value",
        store_sales=(
            columns,
            (1, 1, 1, 4),
            (2, None, 6, 5),
            (3, 1, 2, 4),
            (3, 1, 3, 5),
        ),
        web_sales=("", ()),
        store_returns=("customer_sk return_amt", (3, 2), (4, 2)),
    )
    assert_same_rows(
        df,
        [
            (1, 2, 5, 0, JAN_1, JAN_1, 28, 1),
            (2, 0, 5, 0, None, None, None, 1),
            (3, 1, 9, 2, JAN_28, JAN_29, 0, 4),
        ],
    )


def test_customer_has_one_channel_mix_per_year(run):
    df = run(
        "channel_overlap",
        store_sales=("customer_sk sold_date_sk", (1, 1), (1, 5), (2, 1), (2, 2)),
        web_sales=("bill_customer_sk sold_date_sk", (1, 4), (2, 6)),
    )
    assert_same_rows(
        df, [(2022, "store+web", 1, 2), (2022, "store", 1, 2), (2023, "store", 1, 1)]
    )


def test_same_day_visits_are_ordered_by_ticket_number(run):
    sales = (
        "ticket_number sold_date_sk",
        (10, 1),
        (9, 1),
        (9, 4),
        (2, 2),
        (None, 1),
        (3, 6),
    )
    assert_same_rows(
        run("customer_purchase_sequence", store_sales=sales).drop("customer_sk"),
        [(9, JAN_1, 2, 1, None, 2), (10, JAN_1, 1, 2, 0, 3), (2, JAN_28, 1, 3, 27, 4)],
    )


def test_cohorts_count_calendar_months_across_all_channels(run):
    df = run(
        "cohort_retention",
        store_sales=("customer_sk sold_date_sk", (1, 3), (2, 1), (2, 2), (3, 6)),
        web_sales=("sold_date_sk", (5,), (5,)),
    )
    assert_same_rows(df, [("2022-01", 0, 2, 2, 1.0), ("2022-01", 14, 1, 2, 0.5)])


def test_household_maps_to_lowest_valid_income_band(run):
    df = run(
        "income_band_spend",
        store_sales=("hdemo_sk", (1,), (1,), (7,)),
        household_demographics=("income_band_sk", (2,), (9,), (10,)),
        income_band=(
            "income_band_sk lower_bound upper_bound",
            (2, 5, 5),
            (9, 1, 3),
            (9, 2, 4),
            (10, 0, 9),
        ),
    )
    assert_same_rows(
        df, [("store", 9, 1, 4, 1, 2, 2), ("store", None, None, None, 1, 1, 1)]
    )


def test_reconciliation_reports_dropped_rows_and_join_fan_out(run):
    df = run(
        "layer_reconciliation",
        store_sales=(
            "ticket_number item_sk net_paid",
            (1, 1, 1),
            (2, 1, 10),
            (3, 9, 100),
            (4, None, 1000),
        ),
        store_returns=("", (), (), ()),
        store=("", (), ()),
    )
    stages = [("raw", 4, 1111), ("silver", 3, 111), ("matched", 2, 11), ("gold", 8, 26)]
    empty_channel_rows = [
        (channel, stage, 0, 0)
        for channel in ("web", "catalog")
        for stage, _, _ in stages
    ]
    assert_same_rows(df, [("store", *stage) for stage in stages] + empty_channel_rows)


def test_return_audit_reports_first_applicable_finding(run):
    df = run(
        "return_audit",
        store_sales=("ticket_number sold_date_sk", (2, 2), (3, 2), (4, 1), (4, 2)),
        store_returns=("ticket_number", (1,), (2,), (2,), (3,), (4,), (4,), (None,)),
    )
    assert_same_rows(
        df.drop("channel", "item_sk"),
        [(1, None, 1, "no_sale"), (2, 1, 2, "over_returned"), (3, 1, 1, "before_sale")],
    )


def test_orphan_report_distinguishes_keys_dropped_in_cleansing_from_unknown_keys(run):
    df = run(
        "orphan_key_report",
        web_returns=(
            "returning_customer_sk",
            (None,),
            (1,),
            (1,),
            (2,),
            (3,),
            (3,),
            (3,),
        ),
        customer=("customer_sk current_addr_sk", (1, 1), (1, 2), (2, None)),
    )
    actual_df = df.filter("column_name = 'wr_returning_customer_sk'").drop(
        "column_name"
    )
    assert_same_rows(actual_df, [("web_returns", 1, 2, 1, 3)])


def test_duplicate_key_variant_count_is_case_sensitive(run):
    df = run(
        "repeated_key_report",
        store_sales=(
            "ticket_number quantity",
            (7, 1),
            (7, 1),
            (7, 2),
            (8, 1),
            (None, 1),
            (None, 1),
        ),
        reason=(
            "reason_sk reason_desc",
            (1, "a"),
            (1, "A"),
            (2, None),
            (2, None),
            (3, "b"),
        ),
    )
    assert_same_rows(
        df, [("store_sales", "7/1", 3, 2), ("reason", "1", 2, 2), ("reason", "2", 2, 1)]
    )


def test_distinguishes_cast_losses_from_missing_values(run):
    values = [None, " ", "3 pcs", "NaN", "9" * 12, "9.6", "-1", " 007", "+3"]
    df = run("cast_loss_report", web_sales=("quantity", *zip(values)))
    assert_same_rows(
        df.filter("column_name = 'ws_quantity'"),
        [("web_sales", "ws_quantity", 2, 3, 4)],
    )


def test_dropped_row_is_counted_under_every_failed_rule(run):
    df = run(
        "silver_drop_reasons",
        store_sales=(
            "store_sk quantity net_paid",
            (None, -1, 1),
            (1, -1, 1),
            (1, None, -1),
        ),
        customer=("last_name", ("a",), ("b",), ("b",)),
        item=("rec_end_date", (None,)),
    )
    assert_same_rows(
        df,
        [
            ("store_sales", "null_key", "ss_store_sk", 1),
            ("store_sales", "negative", "ss_quantity", 2),
            ("customer", "duplicate", "c_customer_sk", 2),
            ("item", "bad_order", "i_rec_end_date", 1),
        ],
    )


def test_latest_record_is_selected_by_first_sale_then_load_date(run):
    columns = "first_sales_date_sk load_date current_addr_sk"
    records = (9, DEC_31, 1), (10, JAN_1, 3), (10, JAN_28, 2), (11, DEC_31, None)
    assert_same_rows(
        run("customer_latest_record", customer=(columns, *records)),
        [("1", "1", "1", "2", "1", "10", JAN_28, 3)],
    )


def test_amount_mismatches_are_attributed_to_null_filling(run):
    sales = ("quantity sales_price ext_sales_price", (2, 3, 6), (2, 3, 7), (None, 3, 6))
    df = run("amount_consistency_report", store_sales=sales)
    actual_df = df.filter("column_name = 'ss_ext_sales_price'").drop("column_name")
    assert_same_rows(actual_df, [("store_sales", 3, 2, 1, 7)])


def test_lateness_percentiles_exclude_early_and_undated_rows(run):
    sales = ("sold_date_sk load_date", (2, JAN_29), (1, JAN_28), (3, JAN_1), (6, JAN_1))
    assert_same_rows(
        run("load_lateness_report", store_sales=sales),
        [("store_sales", 4, 1, 1, 1, 14.0, 26.74, 27)],
    )
