"""Compare each query with its reference SQL on tables with nulls and duplicates throughout."""

import inspect

import pyarrow as pa
import pytest

from shelfmill.catalog import QUERIES
from shelfmill.layers.silver import run_silver_from_sources
from shelfmill.plans.extracts import RETURNS, SALES_WEB, build_extract
from shelfmill.plans.lake import Lake
from tests.support import (
    configured,
    get_query_plan,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def silver_dir(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("silver"))
    run_silver_from_sources(spark, rough_dir, output_dir)
    return output_dir


def test_extract_broadcasts_small_dimensions(spark, silver_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            build_extract(Lake(spark, silver_dir=silver_dir), SALES_WEB), "simple"
        )
    assert plan.count("BroadcastHashJoin") == len(SALES_WEB.lookups)
    assert plan.count("SortMergeJoin") == 1


def as_text(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return column.cast(pa.string())


def as_floating_point(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_decimal(column.type)
    return as_text(column).cast(pa.float64()) if is_numeric else column
