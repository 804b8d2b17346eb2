"""Exact column statistics for many tables in one job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegralType, StructField

from shelfmill.functions.text import as_text, quoted
from shelfmill.operators.frames import create_literal_df, summarise, union_all

# Decimals of up to this precision round-trip through a double without loss.
_DOUBLE_PRECISION_DIGITS = 15


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and maximum length of each column as Bronze strings.

    Each column is read once. Values are pre-aggregated before the shuffle, which is keyed by column
    and value, so neither a hot value nor a large column overloads one task.
    """
    metadata, numeric_dfs, string_dfs = [], [], []
    for table, df in tables.items():
        numeric = [column for column in df.schema if _get_scale(column) is not None]
        others = [column for column in df.schema if _get_scale(column) is None]
        for columns, to_sql, cells in (
            (numeric, _unscaled_value_sql, numeric_dfs),
            (others, as_text, string_dfs),
        ):
            if columns:
                cells.append(
                    _unpivot_columns(
                        df, [to_sql(column) for column in columns], len(metadata)
                    )
                )
                metadata += [
                    (table, column.name, _get_scale(column)) for column in columns
                ]

    spark = next(iter(tables.values())).sparkSession
    metadata_df = create_literal_df(
        spark,
        [(column_id, *entry) for column_id, entry in enumerate(metadata)],
        "column_id int, table_name string, column_name string, scale int",
    )
    profilers = ((_profile_numbers, numeric_dfs), (_profile_strings, string_dfs))
    profiles = union_all(
        profile(union_all(cells)) for profile, cells in profilers if cells
    )
    return metadata_df.join(profiles, "column_id", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({n}, 0) AS {n}"
            for n in ("row_count", "null_count", "distinct_count")
        ),
        f"greatest(longest, {_string_length_sql('low')}, {_string_length_sql('high')}) AS max_length",
    )


def _get_scale(column: StructField) -> int | None:
    """Return the scale of an integer column or a decimal that fits a double, otherwise None."""
    dtype = column.dataType
    if isinstance(dtype, DecimalType) and dtype.precision <= _DOUBLE_PRECISION_DIGITS:
        return dtype.scale
    return 0 if isinstance(dtype, IntegralType) else None


def _unscaled_value_sql(column: StructField) -> str:
    """Build SQL for a column's unscaled integer value, such as an amount in cents."""
    value = quoted(column.name)
    scale = _get_scale(column)
    return f"bigint(rint(double({value}) * 1E{scale}))" if scale else f"bigint({value})"


def _string_length_sql(unscaled: str) -> str:
    digits = f"length(ltrim('-', string({unscaled})))"
    return f"int({unscaled} < 0) + greatest({digits}, scale + 1) + int(scale > 0)"


def _unpivot_columns(df: DataFrame, exprs: Sequence[str], first_id: int) -> DataFrame:
    exploded = df.selectExpr(f"posexplode(array({', '.join(exprs)})) AS (place, value)")
    return exploded.selectExpr(f"place + {first_id} AS column_id", "value")


def _profile_strings(cells: DataFrame) -> DataFrame:
    return summarise(
        summarise(cells, ["column_id", "value"], repeats="count(*)"),
        ["column_id"],
        row_count="sum(repeats)",
        null_count="sum(repeats) FILTER (WHERE value IS NULL)",
        distinct_count="count(value)",
        longest="max(length(value))",
    ).selectExpr("*", "bigint(NULL) AS low", "bigint(NULL) AS high")


def _profile_numbers(cells: DataFrame) -> DataFrame:
    """Profile numbers without string casts, using one bitmap row per 64 consecutive values."""
    bitmaps = summarise(
        cells,
        ["column_id", "shiftright(value, 6) AS word"],
        repeats="count(*)",
        seen="bit_or(shiftleft(1L, int(value & 63)))",
        low="min(value)",
        high="max(value)",
    )
    return summarise(
        bitmaps,
        ["column_id"],
        row_count="sum(repeats)",
        null_count="sum(repeats) FILTER (WHERE word IS NULL)",
        distinct_count="sum(bit_count(seen))",
        low="min(low)",
        high="max(high)",
    ).selectExpr("*", "int(NULL) AS longest")
