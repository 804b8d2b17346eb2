"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import io
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.text import build_ddl
from shelfmill.operators.frames import create_literal_df
from shelfmill.plans.spec import FieldType, TableSpec
from shelfmill.plans.tables import BIRTH_DATE_PARTS, CUSTOMER
from tests.samples import SOURCE_FILES
from tests.statements import Statements

STATEMENTS = Statements()

# Disable broadcasts so that every join is a shuffle join, as it is when all tables are large.
NO_BROADCASTS = {
    "spark.shelfmill.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def query_sources(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SOURCE_FILES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def run_reference_query(source_dir: str, name: str) -> pa.Table:
    """Run the named DuckDB reference query against a source directory."""
    return query_sources(source_dir, STATEMENTS.sql(name))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame, expected: pa.Table | Iterable[tuple]) -> None:
    """Assert that rows and duplicate counts match in any order, allowing for float rounding."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = collect_tuples(expected)
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_without_doubles)
    missing = sorted((expected_counts - actual_counts).elements(), key=_without_doubles)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ), f"{row} is not {expected_row}"


def _without_doubles(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def make_valid_row(spec: TableSpec) -> dict[str, str]:
    """Build a valid raw row of strings in which every non-date value is "1"."""
    date_types = (FieldType.DATE, FieldType.LOOSE_DATE)
    fields = [field for field in spec.fields if not field.formula]
    valid_row = {
        field.source: "2022-01-01" if field.kind in date_types else "1"
        for field in fields
    }
    valid_row["load_date"] = "2022-01-02"
    if spec.name == CUSTOMER.name:
        valid_row |= dict(zip(BIRTH_DATE_PARTS, ("1990", "1", "9")))
    return valid_row


def make_raw_df(
    spark: SparkSession, spec: TableSpec, *overrides: dict[str, str | None]
) -> DataFrame:
    """Build an all-string DataFrame with one row per override, each merged into a valid row."""
    valid_row = make_valid_row(spec)
    rows = [list((valid_row | override).values()) for override in overrides]
    return create_literal_df(spark, rows, build_ddl(dict.fromkeys(valid_row, "string")))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes its jobs write, using a temporary event log."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    settings = sc.getConf()
    settings.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            settings,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = Path(log_dir, "events").read_text(encoding="utf-8")
    return sum(map(int, re.findall(r'"Shuffle Bytes Written":(\d+)', events)))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle, excluding those in cached subplans."""
    shuffle_keys, cache_depth = [], math.inf
    for line in get_query_plan(df, "simple").splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth > cache_depth or "Plan ==" in line:
            continue
        cache_depth = depth if "InMemoryTableScan" in line else math.inf
        if match := re.search(r"Exchange hashpartitioning\((.*), \d+\)", line):
            shuffle_keys.append(re.findall(r"(\w+)#\d+", match[1]))
    return shuffle_keys
