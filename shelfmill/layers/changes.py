"""Change feeds: row-level diffs between extract versions, so consumers can avoid a full reload."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.text import quoted
from shelfmill.layers.gold import read_extract_with_manifest
from shelfmill.layers.jobs import GOLD
from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import get_broadcast_limit
from shelfmill.operators.sieve import split_by_bloom_filter
from shelfmill.sources.csv_files import write_csv
from shelfmill.sources.editions import new_edition
from shelfmill.sources.files import require_distinct_folders
from shelfmill.sources.receipts import (
    RunAttempt,
    IncompleteOutput,
    Manifest,
    observe_metrics,
    write_manifest,
)
from shelfmill.sources.scratch import materialised

# Duplicates are exploded in batches to bound the array size for heavily repeated rows.
_COPIES_PER_BATCH = 1024

log = logging.getLogger(__name__)


class ChangeCounts(NamedTuple):
    inserted: int
    deleted: int


def _drop_unchanged_rows(combined_df: DataFrame, columns: list[str]) -> DataFrame:
    """Filter out nearly all rows with no net count change, shuffling only their 128-bit hashes."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to the next column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    hashed_df = combined_df.selectExpr(
        "*", f"xxhash64(1, {hash_args}) AS _high", f"xxhash64(2, {hash_args}) AS _low"
    )
    net_counts_df = summarise(hashed_df, ["_high", "_low"], _gain="sum(_gain)")
    changed_df = materialised(net_counts_df.filter("_gain != 0").select("_high"))
    max_bytes = get_broadcast_limit(combined_df.sparkSession)
    candidates_df, _ = split_by_bloom_filter(
        hashed_df, changed_df, ["_high"], changed_df.count(), max_bytes
    )
    return candidates_df.drop("_high", "_low")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per added or removed occurrence, with ``change_type`` insert or delete.

    A first pass filters out rows whose hash occurs equally often in both snapshots. Only the
    remaining rows are shuffled and compared on all columns with null-safe equality. A change is
    missed only if a deleted row and an inserted row have the same 128-bit hash.
    """
    columns = new_df.columns
    combined_df = new_df.selectExpr("*", "1 AS _gain").unionByName(
        old_df.selectExpr("*", "-1 AS _gain")
    )
    candidates_df = _drop_unchanged_rows(combined_df, columns)
    changed_df = summarise(candidates_df, columns, _gain="sum(_gain)").filter(
        "_gain != 0"
    )
    return (
        changed_df.selectExpr(
            "*", f"explode(sequence(abs(_gain), 1, -{_COPIES_PER_BATCH})) AS _due"
        )
        .selectExpr(
            "*", f"explode(sequence(1, least(_due, {_COPIES_PER_BATCH}))) AS _copy"
        )
        .selectExpr("if(_gain > 0, 'insert', 'delete') AS change_type", *columns)
    )


def publish_changes(
    spark: SparkSession, old_dir: str, new_dir: str, changes_dir: str
) -> ChangeCounts:
    """Diff two published versions and overwrite ``changes_dir`` with the changes as CSV.

    The changes are published only if they reconcile with the row counts in both manifests.
    """
    for version_dir in (old_dir, new_dir):
        require_distinct_folders(spark, version_dir, changes_dir)
    old_df, old_manifest = read_extract_with_manifest(spark, old_dir)
    new_df, new_manifest = read_extract_with_manifest(spark, new_dir)
    if old_manifest.columns != new_manifest.columns:
        raise ValueError(f"{old_dir} and {new_dir} differ in their columns")

    changes_df = diff_snapshots(old_df, new_df)
    observed_df, observation = observe_metrics(
        changes_df, inserted="count_if(change_type = 'insert')"
    )
    with new_edition(spark, changes_dir) as staging_dir:
        write_csv(observed_df, staging_dir)
        rows_out = observation.get["rows"]
        inserted = observation.get["inserted"]
        counts = ChangeCounts(inserted, rows_out - inserted)
        if (
            old_manifest.rows_out + counts.inserted - counts.deleted
            != new_manifest.rows_out
        ):
            raise IncompleteOutput(f"{old_dir} or {new_dir} differs from its receipt")
        name = f"{new_manifest.name}_changes"
        rows_in = old_manifest.rows_out + new_manifest.rows_out
        manifest = Manifest(
            GOLD, name, dict(changes_df.dtypes), rows_in, rows_out, RunAttempt()
        )
        write_manifest(spark, staging_dir, manifest)
    log.info(
        "%s: %d rows inserted and %d deleted, written to %s", name, *counts, changes_dir
    )
    return counts
