"""Tests for ingesting sources into the bronze layer as CSV. The edge-case strings are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfmill.layers.bronze import (
    SOURCE_BYTES_PER_FILE,
    file_tier,
    write_bronze_table,
    read_bronze_with_count,
    read_external_bronze_with_count,
    run_bronze,
)
from shelfmill.layers.jobs import JobFailed
from shelfmill.operators.frames import create_literal_df, ensure_parallelism_and_count
from shelfmill.plans.tables import STORE
from shelfmill.sources.csv_files import Dialect
from shelfmill.sources.receipts import IncompleteOutput
from tests.samples import read_sample
from tests.support import assert_same_rows, get_query_plan

WHITESPACE_CHARS = "".join(map(chr, range(0x21)))


def round_trip(df, bronze_dir):
    write_bronze_table(df, "sample", str(bronze_dir), verify=True)
    return read_bronze_with_count(df.sparkSession, str(bronze_dir), "sample")[0]


def test_round_trip_preserves_strings_except_for_trimming(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "\x00",
        "#",
        "'",
        "a",
        "é",
        "𝄞",
    ]
    tokens += ["\u00a0", "\ufeff", "\u2028", "null"]
    values = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(9000)]
    values += [None, None, None, "N/A", "NaN", "long, " * 50_000]
    rows = list(zip(values[0::3], values[1::3], values[2::3])) + [("a", "b", "c")]
    bronze_df = round_trip(
        create_literal_df(spark, rows, "a string, b string, c string"), tmp_path
    )
    assert_same_rows(
        bronze_df,
        [tuple((v or "").strip(WHITESPACE_CHARS) or None for v in row) for row in rows],
    )


def test_writes_numbers_in_plain_notation_and_dates_in_iso_format(spark, tmp_path):
    df = create_literal_df(
        spark,
        [
            (2**63 - 1, Decimal("0.5"), 2450815.0, date(2021, 1, 2)),
            (None, Decimal("-12"), 1.5, None),
        ],
        "key bigint, `net paid` decimal(7,2), exported double, day date",
    )
    assert_same_rows(
        round_trip(df, tmp_path),
        [
            ("9223372036854775807", "0.50", "2450815", "2021-01-02"),
            (None, "-12.00", "1.5", None),
        ],
    )


def test_file_tier_lower_bounds_are_exclusive():
    row_counts = [0, 200_000, 200_001, 1_000_000, 1_000_001]
    assert [file_tier(row_count) for row_count in row_counts] == [1, 1, 3, 3, 5]


@pytest.mark.parametrize("row_count", [200_001, 1_000_001])
def test_file_count_meets_tier_minimum(spark, tmp_path, row_count):
    write_bronze_table(
        spark.range(row_count, numPartitions=4), "numbers", str(tmp_path)
    )
    assert len(list((tmp_path / "numbers").glob("*.csv"))) >= file_tier(row_count)


def test_file_count_scales_with_source_bytes_for_wide_rows(spark, tmp_path):
    df = spark.range(40, numPartitions=1)
    write_bronze_table(
        df, "wide", str(tmp_path), source_bytes=4 * SOURCE_BYTES_PER_FILE
    )
    assert len(list((tmp_path / "wide").glob("*.csv"))) == 4


@pytest.mark.parametrize(("row_count", "tasks"), [(100_000, 16), (100, 1), (0, 1)])
def test_small_or_well_partitioned_sources_are_not_shuffled(spark, row_count, tasks):
    df, actual_count = ensure_parallelism_and_count(
        spark.range(row_count, numPartitions=tasks)
    )
    assert actual_count == row_count
    assert "Exchange" not in get_query_plan(df)


def test_ingests_all_parquet_files_in_source_directory(spark, tiny_dir, tmp_path):
    stores = read_sample(tiny_dir, "store")
    store_dir = tmp_path / "raw" / "store"
    store_dir.mkdir(parents=True)
    pq.write_table(stores[:10], store_dir / "first.parquet")
    pq.write_table(stores[10:], store_dir / "second.parquet")
    (store_dir / "notes.txt").write_text("not data")
    for _ in range(2):
        run_bronze(spark, str(store_dir.parent), str(tmp_path / "bronze"), [STORE])
    bronze_df, row_count = read_bronze_with_count(
        spark, str(tmp_path / "bronze"), "store"
    )
    assert bronze_df.columns == stores.column_names
    assert bronze_df.count() == row_count == len(stores)


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(JobFailed, match="bronze job for store"):
        run_bronze(spark, str(tmp_path / "raw"), str(tmp_path / "bronze"), [STORE])


def test_rejects_same_source_and_target_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        run_bronze(spark, str(tmp_path), f"file://{tmp_path}/", [STORE])


def test_external_bronze_requires_opt_in_and_complete_output(spark, tmp_path):
    (tmp_path / "reason" / "_temporary").mkdir(parents=True)
    (tmp_path / "reason" / "part.csv").write_bytes(b'key,text\r\n1,"too ""late"""\r\n')
    with pytest.raises(IncompleteOutput):
        read_external_bronze_with_count(
            spark, str(tmp_path), "reason", Dialect.RFC_4180
        )
    (tmp_path / "reason" / "_temporary").rmdir()
    (tmp_path / "reason" / "_SUCCESS").touch()
    with pytest.raises(IncompleteOutput):
        read_bronze_with_count(spark, str(tmp_path), "reason")
    bronze_df, row_count = read_external_bronze_with_count(
        spark, str(tmp_path), "reason", Dialect.RFC_4180
    )
    assert row_count == 1
    assert_same_rows(bronze_df, [("1", 'too "late"')])


def test_reads_backslash_escaped_strings_losslessly(spark, tmp_path):
    rng = random.Random(4)
    tokens = ['"', ",", "\\", "\\", "\n", "\r\n", " ", "'", "a", "é"]
    values = [
        "".join(rng.choices(tokens, k=rng.randint(0, 6))).strip() for _ in range(9000)
    ]
    rows = [("a", "b", "c"), *zip(values[0::3], values[1::3], values[2::3])]

    def escape_field(value):
        escaped = value.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if set(value) & set('",\r\n') else value

    (tmp_path / "sample").mkdir()
    csv_text = "".join(",".join(map(escape_field, row)) + "\n" for row in rows)
    (tmp_path / "sample" / "part.csv").write_bytes(csv_text.encode())
    bronze_df, _ = read_external_bronze_with_count(
        spark, str(tmp_path), "sample", Dialect.BACKSLASH
    )
    assert_same_rows(
        bronze_df, [tuple(value or None for value in row) for row in rows[1:]]
    )
