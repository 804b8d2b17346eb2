"""Tests for the data quality jobs, using synthetic data defects."""

from datetime import date, timedelta

import pyarrow as pa

from shelfmill.plans.tables import STORE_SALES
from shelfmill.quality.deliveries import delivery_volume_anomalies
from shelfmill.quality.repair import TICKET_KEYS, recover_lines
from tests.samples import write_transformed_sources
from tests.support import assert_same_rows, make_raw_df, run_reference_query

LOAD_DATES = [date(2022, 1, 3) + timedelta(days=n) for n in range(200)]


def detect_anomalies(spark, tiny_dir, output_dir, **feeds: dict[date, int]):
    """Return volume anomalies for the given row counts per load date; unlisted feeds are empty."""

    def build_feed(name: str, table: pa.Table) -> pa.Table:
        load_dates = [
            day for day, count in feeds.get(name, {}).items() for _ in range(count)
        ]
        if not load_dates:
            return table[:0]
        rows = table.drop_columns("load_date").take([0] * len(load_dates))
        return rows.append_column("load_date", pa.array(load_dates))

    source_dir = write_transformed_sources(tiny_dir, output_dir, build_feed)
    anomalies_df = delivery_volume_anomalies(spark, source_dir)
    assert_same_rows(
        anomalies_df, run_reference_query(source_dir, "delivery_volume_anomalies")
    )
    return anomalies_df


def test_missing_key_is_filled_only_when_unambiguous_within_ticket(spark):
    rows = [
        ("1", "7", "1"),
        ("1", None, "1"),
        ("1", None, "-1"),
        ("2", "7", "1"),
        ("2", "8", "1"),
        ("2", None, "1"),
        (None, "7", "1"),
        (None, None, "1"),
    ]
    columns = ("ss_ticket_number", "ss_store_sk", "ss_quantity")
    raw_df = make_raw_df(spark, STORE_SALES, *(dict(zip(columns, row)) for row in rows))
    recovered_df = recover_lines(raw_df, STORE_SALES, TICKET_KEYS)
    assert_same_rows(
        recovered_df.select(*columns, "repaired_columns"),
        [("1", "7", 1, "ss_store_sk")],
    )
