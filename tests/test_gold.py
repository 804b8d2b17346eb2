"""Tests for Gold extract shuffle volume with large fact tables and limited broadcast memory."""

import threading

import pytest

from shelfmill.layers import gold
from shelfmill.layers.gold import run_gold
from shelfmill.layers.run import run_layers
from shelfmill.layers.silver import run_silver_from_sources
from shelfmill.operators.joins import BROADCAST_SETTING
from shelfmill.plans.extracts import (
    EXTRACTS,
    SALES,
    SALES_CATALOG,
    SALES_WEB,
    build_extract,
)
from shelfmill.plans.lake import BROADCAST_BUDGET_SETTING, Lake
from shelfmill.plans.tables import ALL_TABLES, CUSTOMER, CUSTOMER_ADDRESS, ITEM
from shelfmill.settings import Settings
from shelfmill.sources.receipts import RunAttempt
from tests.support import configured, measure_shuffle_bytes


@pytest.fixture(scope="module")
def silver_dir(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("silver"))
    input_specs = {spec for extract in EXTRACTS.values() for spec in extract.inputs}
    run_silver_from_sources(spark, rough_dir, output_dir, input_specs)
    return output_dir


@pytest.fixture(autouse=True)
def large_facts(spark, monkeypatch):
    monkeypatch.setattr(Lake, "has_few_rows", lambda *_: False)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def measure_full_shuffle_bytes(spark, silver_dir, extract) -> int:
    fact_df = Lake(spark, silver_dir=silver_dir).silver(extract.fact, "string")
    return measure_shuffle_bytes(spark, fact_df.repartition(8).toArrow)


@pytest.mark.parametrize(
    "extract", [SALES_WEB, SALES_CATALOG], ids=lambda extract: extract.name
)
def test_sales_without_a_return_are_not_shuffled(spark, silver_dir, tmp_path, extract):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_gold(spark, silver_dir, str(tmp_path), [extract])
    )
    assert shuffle_bytes < measure_full_shuffle_bytes(spark, silver_dir, extract) / 2


def test_sales_of_popular_items_are_not_shuffled(
    spark, silver_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Lake, "memory_size", lambda _, spec, *args: 1e12 * (spec is ITEM)
    )
    with configured(spark, {BROADCAST_SETTING: "40000"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: run_gold(spark, silver_dir, str(tmp_path), [SALES_CATALOG])
        )
    assert (
        shuffle_bytes
        < measure_full_shuffle_bytes(spark, silver_dir, SALES_CATALOG) * 2 / 3
    )


def test_resumed_run_avoids_full_shuffle_of_sales(
    spark, rough_dir, silver_dir, tmp_path
):
    settings = Settings(
        source_dir=rough_dir,
        silver_dir=f"{tmp_path}/silver",
        gold_dir=f"{tmp_path}/gold",
    )
    loaded_specs = [spec for spec in ALL_TABLES if spec is not CUSTOMER_ADDRESS]
    run_silver_from_sources(
        spark, rough_dir, settings.silver_dir, loaded_specs, RunAttempt("monday")
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_layers(spark, settings, "monday")
    )
    extracts = (SALES, SALES_WEB, SALES_CATALOG)
    assert shuffle_bytes < sum(
        measure_full_shuffle_bytes(spark, silver_dir, extract) for extract in extracts
    )


def test_extracts_run_sequentially_to_fit_broadcast_budget(
    spark, silver_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Lake, "memory_size", lambda _, spec, *args: 1e6 * (spec is ITEM)
    )
    thread_ids = set()
    monkeypatch.setattr(
        gold,
        "build_extract",
        lambda *args: thread_ids.add(threading.get_ident()) or build_extract(*args),
    )
    extracts = (SALES_WEB, SALES_CATALOG)
    with configured(spark, {BROADCAST_BUDGET_SETTING: "1500000"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: run_gold(spark, silver_dir, str(tmp_path), extracts, verify=True),
        )
    assert len(thread_ids) == 1
    assert (
        shuffle_bytes
        < sum(
            measure_full_shuffle_bytes(spark, silver_dir, extract)
            for extract in extracts
        )
        / 2
    )
