"""Tests comparing sketch-based estimates with exact results."""

from collections import Counter

import pytest

from shelfmill.reports import estimates
from tests.samples import read_sample
from tests.support import run_reference_query


@pytest.fixture(scope="module")
def source_dir(data_dir):
    """Return the path to a dataset large enough to force the sketches to approximate."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def lines(source_dir):
    return run_reference_query(source_dir, "sales_lines").to_pylist()


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, source_dir):
    sales = read_sample(source_dir, "store_sales")
    exact_counts = Counter(
        (column, value)
        for column in ("ss_customer_sk", "ss_addr_sk", "ss_item_sk", "ss_store_sk")
        for value in sales[column].drop_null().to_pylist()
    )
    approx_counts = {
        row[:2]: row[2]
        for row in estimates.approx_heavy_keys(spark, source_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(sales)
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.008 * len(sales)
        assert estimate == pytest.approx(exact_counts[key], abs=0.001 * len(sales))
