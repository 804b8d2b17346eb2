"""Skew-resistant joins, for when one key, such as a walk-in customer, dominates the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfmill.operators.frames import get_shuffle_partitions, summarise
from shelfmill.operators.frequent import find_frequent_values

# Maximum in-memory size of a broadcast lookup table.
BROADCAST_SETTING = "spark.shelfmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Upper bounds on hash table memory per row and per value, excluding string contents.
_BYTES_PER_ROW = 96
_BYTES_PER_VALUE = 16

# Minimum fraction of rows for a key to be hot, which allows about 1,000 hot keys per column.
HOT_KEY_FRACTION = 0.001
# Salt buckets are hash-partitioned, so each must be much smaller than a task to balance the load.
_SALTS_PER_TASK = 8

_SALT_COLUMN = "_salt"
_COMBINATION_COLUMN = "_combination"


@dataclass(frozen=True)
class JoinSide:
    """A dimension that is ready to be joined to a fact table.

    Attributes:
        rows: The columns to add, with the join key renamed to match the fact table.
        small: Whether the dimension is known to be small enough to broadcast.
    """

    rows: DataFrame
    key: str
    how: str
    small: bool


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_hash_table_bytes(
    row_count: int, column_count: int, string_bytes: int
) -> int:
    """Return an upper bound on the broadcast size of a table with scalar columns."""
    return row_count * (_BYTES_PER_ROW + _BYTES_PER_VALUE * column_count) + string_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Check, in one pass, whether a DataFrame with scalar columns fits the broadcast limit."""
    size_exprs = [
        f"sum(octet_length({name}))" for name, dtype in df.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = df.selectExpr("count(*)", *size_exprs).first()
    size = estimate_hash_table_bytes(
        row_count, len(df.columns), sum(filter(None, string_bytes))
    )
    return size <= get_broadcast_limit(df.sparkSession)


def build_join_side(df: DataFrame, key: str, how: str = "inner") -> JoinSide:
    return JoinSide(df, key, how, fits_broadcast(df))


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[int, float]]:
    """Return ``{key hash: fraction of rows}`` for the hot keys of each column, including null.

    This takes one pass over just those columns. A key whose hash collides with that of a hot key
    is also treated as hot, which is harmless.
    """
    hashes = df.select(*(xxhash64(name).alias(name) for name in columns))
    hot_keys = {name: {} for name in columns}
    for row in find_frequent_values(hashes, columns, HOT_KEY_FRACTION).collect():
        hot_keys[row.column_name][row.value] = row.share
    return hot_keys


@dataclass(frozen=True)
class KeySalter:
    """Splits each hot key of a column into salt buckets, in proportion to its frequency.

    The salt is a hash of other columns rather than a random number, so a retried task sends every
    row to the same partition. It is XORed with the key's hash, which gives the join a numeric
    leading sort key.
    """

    key: str
    hot: Mapping[int, float]

    @property
    def join_keys(self) -> list[str]:
        return [_SALT_COLUMN, self.key]

    def deal(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets."""
        return self._salted(
            facts, pmod(F.hash(*spread_by), self._slices(facts.sparkSession))
        )

    def copy(self, dim_df: DataFrame) -> DataFrame:
        """Replicate each dimension row across all of its key's salt buckets."""
        all_buckets = explode(sequence(lit(0), self._slices(dim_df.sparkSession) - 1))
        return self._salted(
            dim_df.withColumn(_SALT_COLUMN, all_buckets), col(_SALT_COLUMN)
        )

    def _salted(self, df: DataFrame, bucket: Column) -> DataFrame:
        return df.withColumn(_SALT_COLUMN, xxhash64(self.key).bitwiseXOR(bucket))

    def _slices(self, spark: SparkSession) -> Column:
        # Rounding up to powers of two leaves only a few IN lists, however many keys are hot.
        total_buckets = _SALTS_PER_TASK * get_shuffle_partitions(spark)
        hashes_by_count = defaultdict(list)
        for key_hash, share in self.hot.items():
            hashes_by_count[1 << ceil(log2(max(total_buckets * share, 1)))].append(
                f"{key_hash}L"
            )
        # A SQL string passes all the hashes in one JVM call instead of one call per hash.
        cases = (
            when(expr(f"xxhash64({self.key}) IN ({', '.join(hashes)})"), bucket_count)
            for bucket_count, hashes in hashes_by_count.items()
        )
        return coalesce(*cases, lit(1))


def salted_join(
    facts: DataFrame,
    side: JoinSide,
    hot_keys: Mapping[int, float],
    spread_by: Sequence[str],
) -> DataFrame:
    """Shuffle-join a dimension, salting ``hot_keys`` to spread their rows over many tasks.

    Only the dimension rows of hot keys are replicated. Supports inner, left and semi joins.
    """
    salter = KeySalter(side.key, hot_keys)
    salted_facts = salter.deal(facts, spread_by)
    replicated_dim = salter.copy(side.rows)
    return salted_facts.join(replicated_dim, salter.join_keys, side.how).drop(
        _SALT_COLUMN
    )


def join_large_dimensions(
    facts: DataFrame,
    sides: Sequence[JoinSide],
    spread_by: Sequence[str],
    recurring: Collection[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join the dimensions that are too large to broadcast. Call this while rows are still narrow.

    Each dimension costs a shuffle of the facts, except that all ``recurring`` keys share one.
    These are keys whose combination repeats across many rows, such as the customers and addresses
    of an order. Their dimensions are joined to the distinct combinations, which are few and narrow.

    Finding hot keys and combinations takes extra passes over the facts. If the facts are expensive
    to compute, pass a materialised table containing all their key combinations as ``keys_from``.
    """
    large = [side for side in sides if not side.small]
    if not large:
        return facts
    keys_df = facts if keys_from is None else keys_from
    recurring_sides = [side for side in large if side.key in recurring]
    if len(recurring_sides) < 2:
        return _join_sides(
            facts,
            large,
            find_hot_keys(keys_df, [side.key for side in large]),
            spread_by,
        )

    # Struct equality is null-safe per field, unlike plain keys, and nullable keys must match here.
    keys = [side.key for side in recurring_sides]
    packed = facts.withColumn(_COMBINATION_COLUMN, struct(*keys))
    keys_df = keys_df.withColumn(_COMBINATION_COLUMN, struct(*keys))
    hot_keys = find_hot_keys(
        keys_df, [_COMBINATION_COLUMN, *(side.key for side in large)]
    )
    lookup = _join_sides(
        keys_df.select(*keys).distinct(), recurring_sides, hot_keys, spread_by=keys
    )
    lookup = lookup.withColumn(_COMBINATION_COLUMN, struct(*keys)).drop(*keys)
    remaining_sides = [side for side in large if side.key not in keys]
    remaining_sides.append(JoinSide(lookup, _COMBINATION_COLUMN, "inner", small=False))
    joined = _join_sides(packed.drop(*keys), remaining_sides, hot_keys, spread_by)
    return joined.select("*", f"{_COMBINATION_COLUMN}.*").drop(_COMBINATION_COLUMN)


def _join_sides(
    df: DataFrame,
    sides: Sequence[JoinSide],
    hot_keys: Mapping[str, Mapping[int, float]],
    spread_by: Sequence[str],
) -> DataFrame:
    for side in sides:
        df = salted_join(df, side, hot_keys[side.key], spread_by)
    return df


def join_broadcast_sides(facts: DataFrame, sides: Sequence[JoinSide]) -> DataFrame:
    """Broadcast-join the small dimensions, avoiding a shuffle."""
    for side in sides:
        if side.small:
            facts = facts.join(broadcast(side.rows), side.key, side.how)
    return facts


def join_side(facts: DataFrame, side: JoinSide, spread_by: Sequence[str]) -> DataFrame:
    """Broadcast a small dimension, or use a salted join, which evaluates the facts twice."""
    return join_broadcast_sides(join_large_dimensions(facts, [side], spread_by), [side])


def join_unsalted(agg_df: DataFrame, side: JoinSide) -> DataFrame:
    """Like ``join_side``, for aggregates that have few rows per key and so need no salting."""
    return agg_df.join(
        broadcast(side.rows) if side.small else side.rows, side.key, side.how
    )


def with_group_aggregate(
    df: DataFrame,
    key: str,
    agg_func: str,
    value_expr: str,
    output_col: str,
    spread_by: str,
) -> DataFrame:
    """Add the per-key ``min``, ``max`` or ``sum`` of ``value_expr`` to each row.

    A window over the key would put a hot key into one task, as would a join with a plain
    aggregate, which adaptive query execution cannot split. Instead, each key is salted with a hash
    of ``spread_by``, and the window combines just one partial aggregate per salt bucket.
    """
    bucket_count = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        _SALT_COLUMN, expr(f"pmod(xxhash64({spread_by}), {bucket_count})")
    )
    partial_agg = summarise(
        salted, [key, _SALT_COLUMN], _partial=f"{agg_func}({value_expr})"
    )
    final_agg = partial_agg.selectExpr(
        key,
        _SALT_COLUMN,
        f"{agg_func}(_partial) OVER (PARTITION BY {key}) AS {output_col}",
    )
    return salted.join(final_agg, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)
