"""End-to-end pipeline tests for failures, resumed runs and empty sources."""

import csv
import gzip
from dataclasses import replace
from decimal import Decimal

import pytest
from shelfmill.layers.gold import read_extract
from shelfmill.layers.run import recount, run_layers, build_settings_for_folder
from shelfmill.plans.extracts import SALES
from shelfmill.plans.tables import ALL_TABLES, STORE
from shelfmill.sources.receipts import IncompleteOutput
from tests.samples import write_transformed_sources


def list_data_files(directory):
    return set(directory.rglob("part-*"))


def test_empty_sources_produce_empty_extracts(spark, tiny_dir, tmp_path):
    source_dir = write_transformed_sources(
        tiny_dir, tmp_path / "raw", lambda _, table: table[:0]
    )
    settings = build_settings_for_folder(source_dir, str(tmp_path))
    receipts = run_layers(spark, settings)
    assert [(receipt.rows_in, receipt.rows_out) for receipt in receipts] == [
        (0, 0)
    ] * 48
    assert {
        Decimal(receipt.amount) for receipt in receipts if receipt.layer == "gold"
    } == {0}
    extract_df = read_extract(spark, settings.gold_dir, "sales")
    assert extract_df.columns == SALES.columns
    assert extract_df.isEmpty()


def test_unpublished_extract_cannot_be_read(spark, tmp_path):
    with pytest.raises(IncompleteOutput):
        read_extract(spark, str(tmp_path), "sales")
