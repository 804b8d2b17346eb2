"""Tests for overwriting extracts and generating the change feed between their versions."""

import pytest

from shelfmill.layers.changes import diff_snapshots, publish_changes
from shelfmill.layers.gold import (
    read_extract_with_manifest,
    publish_extract,
    read_extract,
)
from shelfmill.operators.frames import create_literal_df
from shelfmill.operators.joins import BROADCAST_SETTING
from shelfmill.sources.receipts import IncompleteOutput
from tests.support import assert_same_rows, configured, measure_shuffle_bytes

SCHEMA = "name string, amount int"


def write_version(spark, version_dir, rows) -> str:
    df = create_literal_df(spark, rows, SCHEMA).coalesce(1)
    publish_extract(
        df,
        version_dir.name,
        str(version_dir.parent),
        rows_in=len(rows),
        control_amount="amount",
    )
    return str(version_dir)


def test_diff_counts_duplicates_and_compares_values_exactly(spark):
    old_rows = [("same", None), ("Case", 1), *[("fewer", 1)] * 3, ("more", 1)]
    new_rows = [
        ("same", None),
        ("case", 1),
        ("fewer", 1),
        *[("more", 1)] * 2050,
        (None, None),
    ]
    assert_same_rows(
        diff_snapshots(
            create_literal_df(spark, old_rows, SCHEMA),
            create_literal_df(spark, new_rows, SCHEMA),
        ),
        [("delete", "Case", 1), ("insert", "case", 1), ("insert", None, None)]
        + [("delete", "fewer", 1)] * 2
        + [("insert", "more", 1)] * 2049,
    )


def test_diff_does_not_shuffle_payload_of_unchanged_rows(spark):
    text_expr = " || ".join(f"sha2(string(id * 8 + {part}), 512)" for part in range(8))
    old_df, new_df = (
        spark.range(n, n + 5000).selectExpr("id", f"{text_expr} AS text")
        for n in (0, 1)
    )

    def check_diff():
        changes_df = diff_snapshots(old_df, new_df).drop("text")
        assert_same_rows(changes_df, [("delete", 0), ("insert", 5000)])

    text_bytes = 2 * 5000 * 1024
    assert 0 < measure_shuffle_bytes(spark, check_diff) < text_bytes / 10


@pytest.mark.parametrize("broadcast_bytes", ["-1", "200", "1000000"])
def test_diff_detects_value_moved_between_columns(spark, broadcast_bytes):
    old_df = create_literal_df(
        spark, [("a", None), ("bc", "d"), ("e", "f")], "x string, y string"
    )
    new_df = create_literal_df(
        spark, [(None, "a"), ("b", "cd"), ("e", "f")], "x string, y string"
    )
    with configured(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert_same_rows(
            diff_snapshots(old_df, new_df),
            [("delete", "a", None), ("insert", None, "a")]
            + [("delete", "bc", "d"), ("insert", "b", "cd")],
        )


def test_publish_changes_overwrites_output_unless_a_version_is_corrupt(spark, tmp_path):
    old_dir = write_version(spark, tmp_path / "monday", [("a", 1), ("b", 2)])
    new_dir = write_version(
        spark, tmp_path / "tuesday", [("a", 1), ("b", 3), ('"c",\nd', None)]
    )
    changes_dir = str(tmp_path / "changes")
    assert publish_changes(spark, old_dir, new_dir, changes_dir) == (2, 1)
    assert publish_changes(spark, old_dir, old_dir, changes_dir) == (0, 0)

    next((tmp_path / "tuesday").glob("*.csv")).unlink()
    with pytest.raises(IncompleteOutput, match="differs from its receipt"):
        publish_changes(spark, old_dir, new_dir, changes_dir)
    assert read_extract_with_manifest(spark, changes_dir)[0].isEmpty()


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    write_version(spark, tmp_path / "sales", [("a", 1)])
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made up')) AS name", "1 AS amount"
    )
    with pytest.raises(Exception, match="made up"):
        publish_extract(
            failing_df, "sales", str(tmp_path), rows_in=1, control_amount="amount"
        )
    assert_same_rows(read_extract(spark, str(tmp_path), "sales"), [("a", 1)])
