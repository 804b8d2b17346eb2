"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MIN_ROWS_PER_TASK = 10_000
_MIN_SCAN_TASKS = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarise(
    rows: DataFrame, by: Sequence[str], /, **aggregates: str | Column
) -> DataFrame:
    """Group by the SQL expressions in ``by`` and compute one named aggregate per keyword."""
    agg_exprs = [
        (expr(aggregate) if isinstance(aggregate, str) else aggregate).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*map(expr, by)).agg(*agg_exprs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows that can be read without a Python worker."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Repartition a scan if needed for expensive per-row work, and return it with its row count.

    Parquet row groups are not splittable, so a source with very few of them has as few non-empty
    partitions. Only such a source is shuffled. Counting reads no columns.
    """
    row_count, non_empty_partitions = (
        rows.selectExpr("spark_partition_id() % 64 AS task")
        .selectExpr("count(*)", "coalesce(bit_count(bit_or(shiftleft(1L, task))), 0)")
        .first()
    )
    num_partitions = min(
        row_count // _MIN_ROWS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if non_empty_partitions < min(num_partitions, _MIN_SCAN_TASKS):
        rows = rows.repartition(num_partitions)
    return rows, row_count


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Like ``ensure_parallelism_and_count``, but return only the DataFrame."""
    return ensure_parallelism_and_count(rows)[0]
