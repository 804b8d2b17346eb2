"""Tests for Silver table writes: overwrites, audit counts, file limits and corruption checks."""

import os
from dataclasses import replace

import pytest

from shelfmill.layers import bronze as bronze_layer
from shelfmill.layers.bronze import write_bronze_table
from shelfmill.layers.jobs import JobFailed
from shelfmill.layers.silver import load_table, run_silver, run_silver_from_sources
from shelfmill.layers.silver_queries import silver_compact_files
from shelfmill.operators.joins import BROADCAST_SETTING
from shelfmill.plans.lake import BROADCAST_BUDGET_SETTING, Lake
from shelfmill.plans.tables import (
    CUSTOMER,
    FACTS,
    ITEM,
    ITEM_WITH_CURRENT,
    REASON,
    STORE_SALES,
)
from shelfmill.sources.csv_files import Dialect
from shelfmill.sources.editions import list_superseded_versions
from shelfmill.sources.receipts import OUTDATED_MARKER, MANIFEST_FILE, IncompleteOutput
from shelfmill.sources.silver_store import SilverStore
from tests.support import (
    assert_same_rows,
    configured,
    make_raw_df,
    measure_shuffle_bytes,
)


def load(spark, folder, spec, *overrides):
    manifest = load_table(
        make_raw_df(spark, spec, *overrides), len(overrides), spec, str(folder)
    )
    stored_count = SilverStore(spark, str(folder)).read(spec).count()
    return manifest.rows_in, manifest.rows_dropped, manifest.rows_out, stored_count


@pytest.mark.parametrize("spec", [REASON, CUSTOMER], ids=lambda spec: spec.name)
def test_load_overwrites_table_unless_input_is_empty(spark, tmp_path, spec):
    (key,) = spec.key
    assert load(spark, tmp_path, spec) == (0, 0, 0, 0)
    assert not (tmp_path / spec.name).exists()
    assert load(spark, tmp_path, spec, {}, {key: "2"}, {key: None}) == (3, 1, 2, 2)
    assert load(spark, tmp_path, spec) == (0, 0, 0, 2)
    assert load(spark, tmp_path, spec, {key: None}) == (1, 1, 0, 0)


def test_read_raises_for_missing_or_incomplete_table(spark, tmp_path):
    with pytest.raises(IncompleteOutput, match="no Silver table"):
        SilverStore(spark, str(tmp_path)).read(REASON)
    load(spark, tmp_path, REASON, {})
    (tmp_path / "reason" / MANIFEST_FILE).unlink()
    with pytest.raises(IncompleteOutput, match="not completely written"):
        SilverStore(spark, str(tmp_path)).read(REASON)


def test_missing_bronze_file_fails_silver_job(spark, tmp_path):
    bronze = tmp_path / "bronze"
    silver = tmp_path / "silver"
    write_bronze_table(make_raw_df(spark, REASON, {}, {}), "reason", str(bronze))
    max((bronze / "reason").glob("*.csv"), key=os.path.getsize).unlink()
    with pytest.raises(JobFailed, match="silver job for reason") as exc_info:
        run_silver(spark, str(bronze), str(silver), [REASON])
    assert isinstance(exc_info.value.__cause__, IncompleteOutput)
    assert not (silver / "reason" / MANIFEST_FILE).exists()


def test_quarantine_row_count_matches_rows_dropped(spark, tiny_dir, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    for manifest in run_silver_from_sources(
        spark, tiny_dir, str(tmp_path / "silver"), FACTS, quarantine_dir=quarantine
    ):
        assert (
            spark.read.parquet(f"{quarantine}/{manifest.name}").count()
            == manifest.rows_dropped
        )


def test_file_limit_does_not_shuffle_rows(spark, tmp_path):
    spec = replace(REASON, file_limit=3)
    df = spark.range(0, 1000, 1, 8).selectExpr(
        *(f"id AS {name}" for name in spec.columns)
    )
    # Counting the input rows still shuffles one partial count per task.
    assert (
        measure_shuffle_bytes(spark, lambda: load_table(df, 1000, spec, str(tmp_path)))
        < 1000
    )
    stored_df = SilverStore(spark, str(tmp_path)).read(spec)
    assert len(stored_df.inputFiles()) == 3
    assert_same_rows(stored_df, [(str(key),) * 3 for key in range(1000)])

    load_table(df.coalesce(1), 1000, spec, str(tmp_path))
    assert len(SilverStore(spark, str(tmp_path)).read(spec).inputFiles()) == 3
    assert load(spark, tmp_path, spec, {"r_reason_sk": None}) == (1, 1, 0, 0)


def test_broadcast_check_uses_uncompressed_size_of_selected_columns(spark, tmp_path):
    load(spark, tmp_path, REASON, *[{"r_reason_desc": "x" * 100_000}] * 20)
    with configured(spark, {BROADCAST_SETTING: "1000000"}):
        lake = Lake(spark, silver_dir=str(tmp_path))
    assert lake.is_small(REASON, ["r_reason_sk", "r_reason_id"])
    assert not lake.is_small(REASON, ["r_reason_sk", "r_reason_desc"])


def test_concurrent_jobs_share_broadcast_budget(spark):
    with configured(spark, {BROADCAST_SETTING: "60", BROADCAST_BUDGET_SETTING: "200"}):
        single_job_lake = Lake(spark, "raw")
        concurrent_lake = Lake(spark, "raw", concurrent_jobs=4)
    assert single_job_lake.choose_broadcasts([50, 70, 10, 40]) == [
        True,
        False,
        True,
        True,
    ]
    assert concurrent_lake.choose_broadcasts([50, 70, 10, 40]) == [
        False,
        False,
        True,
        True,
    ]


def test_incomplete_bronze_write_fails_silver_job(spark, tmp_path, monkeypatch):
    bronze = str(tmp_path / "bronze")
    silver = str(tmp_path / "silver")
    monkeypatch.setattr(
        bronze_layer, "as_landed", lambda df: df.filter("r_reason_sk = '1'")
    )
    with pytest.raises(IncompleteOutput, match="holds 1 of 2 rows"):
        write_bronze_table(
            make_raw_df(spark, REASON, {}, {"r_reason_sk": "2"}), "reason", bronze
        )
    with pytest.raises(JobFailed, match="silver job for reason"):
        run_silver(spark, bronze, silver, [REASON])


@pytest.mark.parametrize("foreign", [None, Dialect.RFC_4180])
def test_failed_bronze_write_keeps_previous_files_but_marks_them_outdated(
    spark, tmp_path, foreign
):
    bronze = tmp_path / "bronze"
    silver = str(tmp_path / "silver")
    two_row_df = make_raw_df(spark, REASON, {}, {"r_reason_sk": "2"})
    write_bronze_table(make_raw_df(spark, REASON, {}), "reason", str(bronze))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(IncompleteOutput):
        patch.setattr(
            bronze_layer, "as_landed", lambda df: df.filter("r_reason_sk = '2'")
        )
        write_bronze_table(two_row_df, "reason", str(bronze))
    with pytest.raises(JobFailed, match="silver job for reason"):
        run_silver(spark, str(bronze), silver, [REASON], foreign=foreign)

    (bronze / "reason" / OUTDATED_MARKER).unlink()
    run_silver(spark, str(bronze), silver, [REASON], foreign=foreign)
    assert_same_rows(
        SilverStore(spark, silver).read(REASON).select("r_reason_sk"), [("1",)]
    )
    write_bronze_table(two_row_df, "reason", str(bronze))
    assert (
        run_silver(spark, str(bronze), silver, [REASON], foreign=foreign)[0].rows_out
        == 2
    )


def test_reload_retains_previous_quarantine_version(spark, tmp_path):
    silver = str(tmp_path / "silver")
    quarantine = str(tmp_path / "quarantine")
    for row_count in (1, 2):
        invalid_df = make_raw_df(spark, REASON, *[{"r_reason_sk": None}] * row_count)
        load_table(invalid_df, row_count, REASON, silver, quarantine_dir=quarantine)
    versions = [
        *list_superseded_versions(spark, f"{quarantine}/reason"),
        f"{quarantine}/reason",
    ]
    assert [spark.read.parquet(version).count() for version in versions] == [1, 2]


# Synthetic corruption: a truncated record, a record with an extra field, and a missing record.
@pytest.mark.parametrize(
    "damage", [lambda r: r[:-11], lambda r: f"{r},1", lambda _: ""]
)
@pytest.mark.parametrize("spec", [STORE_SALES, CUSTOMER], ids=lambda spec: spec.name)
def test_corrupt_record_fails_reload_and_preserves_existing_table(
    spark, tmp_path, spec, damage
):
    bronze = tmp_path / "bronze"
    silver = tmp_path / "silver"
    load(spark, silver, spec, {})
    write_bronze_table(
        make_raw_df(spark, spec, {}, {}, {}).coalesce(1), spec.name, str(bronze)
    )
    (file,) = (bronze / spec.name).glob("*.csv")
    *lines, last_line = file.read_text().splitlines()
    file.write_text("\n".join([*lines, damage(last_line)]))
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(JobFailed, match=f"silver job for {spec.name}"):
        run_silver(spark, str(bronze), str(silver), [spec])
    assert SilverStore(spark, str(silver)).read(spec).count() == 1
    assert {file.parent.name for file in silver.rglob("*.parquet")} == {spec.name}


def test_overwrite_retains_superseded_version(spark, tmp_path):
    load(spark, tmp_path, REASON, {})
    load(spark, tmp_path, REASON, {}, {})
    (previous_version,) = list_superseded_versions(spark, str(tmp_path / "reason"))
    assert spark.read.parquet(previous_version).count() == 1
