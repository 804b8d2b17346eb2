"""Tests that streaming results are independent of batching, arrival order, restarts and replays."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from shelfmill.layers.bronze import as_landed
from shelfmill.plans.tables import STORE_SALES
from shelfmill.sources.batch_history import BatchHistory
from shelfmill.sources.csv_files import write_csv
from shelfmill.sources.files import HadoopPath
from shelfmill.sources.raw import read_source
from shelfmill.streaming.feeds import read_csv_stream
from shelfmill.streaming.silver import await_cleansing, read_cleansed, start_cleansing
from tests.samples import read_sample
from tests.support import assert_same_rows, make_raw_df, run_reference_query

FEEDS = ("store_sales", "store_returns", "web_sales", "customer_dim")
NUM_BATCHES = 3


def land_batches(source_dir: str, landing_dir: Path) -> Iterator[int]:
    """Write a random subset of every feed per batch to simulate out-of-order arrival.

    The last batch's files get a 1970 modification time, as if copied with timestamps preserved.
    """
    landing_dir.mkdir()
    shutil.copy(f"{source_dir}/date_dim.parquet", landing_dir)
    for batch_id in range(NUM_BATCHES):
        for seed, name in enumerate(FEEDS):
            table = read_sample(source_dir, name)
            batch_ids = np.random.default_rng(seed).integers(
                NUM_BATCHES, size=len(table)
            )
            (landing_dir / name).mkdir(exist_ok=True)
            pq.write_table(
                table.filter(batch_ids == batch_id),
                landing_dir / name / f"{batch_id}.parquet",
            )
            if batch_id == NUM_BATCHES - 1:
                os.utime(landing_dir / name / f"{batch_id}.parquet", (0, 0))
        yield batch_id


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between the write and the commit."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_each_landed_csv_file_is_cleansed_exactly_once(spark, rough_dir, tmp_path):
    sales_df = read_source(spark, rough_dir, STORE_SALES.name)
    landing_dir, silver, checkpoint = (
        tmp_path / name for name in ("inbox", "silver", "checkpoint")
    )
    audits = {}
    for batch_id in range(NUM_BATCHES):
        batch_df = sales_df.filter(
            f"pmod(hash(ss_item_sk), {NUM_BATCHES}) = {batch_id}"
        )
        existing_files = set(landing_dir.glob("*.csv"))
        write_csv(as_landed(batch_df), str(landing_dir), mode="append")
        if batch_id == NUM_BATCHES - 1:
            for file in set(landing_dir.glob("*.csv")) - existing_files:
                os.utime(file, (0, 0))
        stream_df = read_csv_stream(spark, str(landing_dir), sales_df.columns)
        query = start_cleansing(stream_df, STORE_SALES, str(silver), str(checkpoint))
        audits |= {audit.batch_id: audit for audit in await_cleansing(query)}
        if batch_id == 1:
            delete_last_commit(checkpoint)

    expected = run_reference_query(rough_dir, "silver_store_sales")
    assert_same_rows(read_cleansed(spark, STORE_SALES, str(silver)), expected)
    assert sum(audit.rows_read for audit in audits.values()) == sales_df.count()
    assert sum(audit.rows_written for audit in audits.values()) == len(expected)


def test_query_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    landing_dir, silver, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "silver", "checkpoint")
    )
    raw_df = make_raw_df(spark, STORE_SALES, {}, {"ss_item_sk": None}).coalesce(1)
    write_csv(raw_df, landing_dir)
    stream_df = read_csv_stream(spark, landing_dir, raw_df.columns)
    query = start_cleansing(
        stream_df, STORE_SALES, silver, checkpoint, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_csv(raw_df, landing_dir, mode="append")
        # The first call may return based on a directory listing that began before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert await_cleansing(query) == [(0, 2, 1, 1), (1, 2, 1, 1)]


def test_history_lookup_cost_does_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    history = BatchHistory(
        spark, str(tmp_path), {"batch": "int", "block": "int"}, "block", fan_in=3
    )
    patterns, original_find = [], HadoopPath.find
    monkeypatch.setattr(
        HadoopPath,
        "find",
        lambda *args: patterns.append(args[1]) or original_find(*args),
    )
    for batch_count in range(1, 29):
        batch_df = spark.range(2, numPartitions=1).selectExpr(
            f"{batch_count - 1} AS batch", "int(id) AS block"
        )
        history.write(batch_count - 1, batch_df)
        if batch_count in (4, 10, 28):
            assert_same_rows(
                history.before(batch_count, [1, 7]),
                [(n, 1) for n in range(batch_count)],
            )
            patterns.clear()
            assert len(history.before(batch_count, [1, 7]).inputFiles()) == 2
            assert len(patterns) == 1

    superseded_dirs = history.superseded()
    assert len(superseded_dirs) == 27 + 9 + 3
    history_df = history.everything()
    assert history_df.count() == 56
    assert {Path(file).parents[1].name for file in history_df.inputFiles()}.isdisjoint(
        Path(directory).name for directory in superseded_dirs
    )
