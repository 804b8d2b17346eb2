"""Tests for incremental loads under simulated replays, out-of-order batches and failures."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shelfmill.functions.layout import key_block
from shelfmill.loads.current import current_sales_lines
from shelfmill.loads.history import build_scd2_history
from shelfmill.loads.monthly import MonthlySales
from shelfmill.operators.frames import create_literal_df
from shelfmill.plans.tables import CATALOG_SALES, STORE_SALES
from shelfmill.sources.batch_table import BatchTable
from tests.support import assert_same_rows, make_raw_df, collect_tuples


@pytest.fixture
def days(spark):
    dates = [(1, date(2022, 1, 31)), (2, date(2022, 2, 1))]
    return create_literal_df(spark, dates, "d_date_sk bigint, d_date date")


def make_store_sales(spark, *date_keys):
    return make_raw_df(
        spark, STORE_SALES, *({"ss_sold_date_sk": key} for key in date_keys)
    )


def get_line_counts(table: MonthlySales):
    return table.totals().select("sold_month", "batch_no", "line_count")


def test_late_arriving_lines_load_into_sale_month_and_replay_is_idempotent(
    spark, days, tmp_path
):
    table = MonthlySales(spark, str(tmp_path))
    assert table.load(1, make_store_sales(spark, "1", "1", None), days) == 2
    assert table.load(2, make_store_sales(spark, "1", "2", "9"), days) == 3
    assert table.load(2, make_store_sales(spark, "1", "2", "9"), days) == 0
    assert table.load(3, make_store_sales(spark), days) == 0
    assert_same_rows(
        get_line_counts(table),
        [("2022-01", 1, 2), ("2022-01", 2, 1), ("2022-02", 2, 1), ("unknown", 2, 1)],
    )


def test_reloading_incomplete_or_corrected_batches_creates_no_duplicates(
    spark, days, tmp_path
):
    table = MonthlySales(spark, str(tmp_path))
    table.load(1, make_store_sales(spark, "1"), days)
    (tmp_path / "batch_no=1" / "_complete").unlink()
    assert table.read().isEmpty()
    table.load(1, make_store_sales(spark, "1", "2"), days)
    assert_same_rows(get_line_counts(table), [("2022-01", 1, 1), ("2022-02", 1, 1)])
    table.load(1, make_store_sales(spark, "2"), days, replace=True)
    assert_same_rows(get_line_counts(table), [("2022-02", 1, 1)])


def test_failed_overwrite_preserves_committed_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    table.write(1, spark.range(2))
    with pytest.raises(PySparkException, match="disk full"):
        failing_df = spark.range(2).select(
            raise_error("disk full").cast("long").alias("id")
        )
        table.write(1, failing_df.repartition(2))
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    table.write(1, spark.range(5, 6))
    assert_same_rows(table.read(), [(5, 1)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(5, 1)])


def make_catalog_sales(spark, *rows):
    columns = ("cs_order_number", "load_date", "cs_net_paid")
    return make_raw_df(spark, CATALOG_SALES, *(dict(zip(columns, row)) for row in rows))


def read_order_payments(table):
    return table.read().select("cs_order_number", "cs_net_paid")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_merge_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        make_catalog_sales(spark, ("1", "2022-01-01", "50"), ("2", "2022-01-01", "7")),
        make_catalog_sales(spark, ("1", "2022-01-05", "9"), ("1", "2022-01-05", "10")),
        make_catalog_sales(spark, ("2", "2022-01-09", "8")).withColumn(
            "cs_promo_sk", lit("")
        ),
    ]
    table = current_sales_lines(spark, str(tmp_path))
    for batch_index in order:
        table.merge(batches[batch_index])
    assert_same_rows(read_order_payments(table), [("1", 10), ("2", 7)])
    assert table.read().columns == [*CATALOG_SALES.columns, "load_date"]


def test_merge_rewrites_only_affected_blocks_and_preserves_data_on_failure(
    spark, tmp_path
):
    table = current_sales_lines(spark, str(tmp_path))
    table.merge(
        make_catalog_sales(
            spark, ("1", "2022-01-01", "1"), ("900000", "2022-01-01", "2")
        )
    )
    initial_files = set(table.read().inputFiles())

    correction_df = make_catalog_sales(spark, ("900000", "2022-01-02", "2.50"))
    with pytest.raises(PySparkException, match="disk full"):
        failing_col = raise_error("disk full").cast("string")
        table.merge(correction_df.repartition(2).withColumn("cs_quantity", failing_col))
    assert_same_rows(read_order_payments(table), [("1", 1), ("900000", 2)])

    table.merge(correction_df)
    assert_same_rows(
        read_order_payments(table), [("1", 1), ("900000", Decimal("2.50"))]
    )
    assert len(initial_files & set(table.read().inputFiles())) == 1
    assert len(table.table.superseded()) == 1


def test_key_block_count_and_size_are_bounded_for_large_key_ranges(spark):
    blocks_df = spark.range(0, 10**11, 10**6).selectExpr(
        f"{key_block('string(id)')} AS block"
    )
    sizes = [size for _, size in collect_tuples(blocks_df.groupBy("block").count())]
    assert len(sizes) < 1000
    assert max(sizes) < 0.02 * sum(sizes)
    edge_cases_df = create_literal_df(
        spark, [("0",), ("-5",), (str(-(2**63)),), ("A-17",)], "key string"
    )
    assert None not in [
        block for (block,) in collect_tuples(edge_cases_df.selectExpr(key_block("key")))
    ]


def test_scd2_history_adds_version_only_when_attributes_change(spark):
    load_dates = [date(2022, 1, day) for day in (1, 5, 9, 20)]
    records = [
        (1, "Oslo", load_dates[0]),
        (1, "Oslo", load_dates[1]),
        (1, None, load_dates[2]),
    ]
    records += [
        (1, "Bern", load_dates[3]),
        (1, "Oslo", load_dates[3]),
        (2, None, load_dates[1]),
    ]
    assert_same_rows(
        build_scd2_history(
            create_literal_df(spark, records, "key int, city string, load_date date"),
            "key",
        ),
        [
            (1, 1, load_dates[0], date(2022, 1, 8), "Oslo", None),
            (1, 2, load_dates[2], date(2022, 1, 19), None, "city"),
            (1, 3, load_dates[3], None, "Oslo", "city"),
            (2, 1, load_dates[1], None, None, None),
        ],
    )
