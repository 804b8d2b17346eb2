"""Broadcast and salted join helpers for joining operator results back to a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# Maximum number of narrow rows to broadcast. The default takes about 100 MB as a hash table.
BROADCAST_ROWS_SETTING = "spark.shelfmill.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

_MAX_SALTED_GROUPS = 100_000
_MIN_ROWS_PER_SALT = 64


def row_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def can_broadcast(df: DataFrame, weight: Column | None = None) -> bool:
    """Check if a materialised DataFrame is small enough to broadcast.

    Use ``weight`` to count a wide row as several narrow rows.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    size = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return size <= limit


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Mark a materialised DataFrame for broadcast if ``can_broadcast``, avoiding a shuffle join."""
    return broadcast(df) if can_broadcast(df, weight) else df


def join_groups(
    members: DataFrame,
    groups: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join members to their groups, salting large groups to handle skew.

    ``groups`` must be materialised, with one row per key and the group size in ``members``. Groups
    with more than 1/100,000 of all members are split into salt buckets of that size, so at most
    100,000 skewed keys are broadcast. The salt is a hash of ``salt_columns``, which keeps it
    deterministic across task retries.
    """
    total_members, max_group_size = (
        groups.agg(F.sum("members"), F.max("members")).fillna(0).first()
    )
    rows_per_salt = max(total_members / _MAX_SALTED_GROUPS, _MIN_ROWS_PER_SALT)
    if max_group_size <= rows_per_salt:
        return members.join(groups, keys, how)
    salts_per_group = ceil(col("members") / rows_per_salt).alias("_slices")
    skewed_groups = broadcast(
        groups.filter(col("members") > rows_per_salt).select(*keys, salts_per_group)
    )
    num_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_groups, keys, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    salted_members = add_salt(members, pmod(xxhash64(*salt_columns), num_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted_members.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")
