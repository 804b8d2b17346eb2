"""Partial broadcast joins for large dimensions in which a few keys match most of the facts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    zeroifnull,
)

from shelfmill.operators.frames import summarise, union_all
from shelfmill.operators.joins import (
    JoinSide,
    estimate_hash_table_bytes,
    find_hot_keys,
    salted_join,
)
from shelfmill.operators.sieve import split_by_bloom_filter
from shelfmill.sources.scratch import materialised

# Fraction of the memory budget for each of the two Bloom filters. The popular rows get the rest.
_BLOOM_FILTER_FRACTION = 1 / 8
# Keys are ranked by log-frequency bin, with ties split into hash buckets: at most 4,096 ranks.
_BINS_PER_DOUBLING = 4
_BUCKETS_PER_BIN = 16

_MATCHED_COLUMN = "_found"


@dataclass(frozen=True)
class SplitSide:
    """A dimension whose popular rows are broadcast, so only facts with rare keys are shuffled.

    ``join_rare`` followed by ``join_popular`` is equivalent to the side's inner or left join. Run
    other shuffles between the two, while most rows do not yet carry the dimension's values.
    """

    side: JoinSide
    popular: DataFrame
    popular_count: int
    rare: DataFrame
    rare_count: int
    hot: Mapping[int, float]
    sieve_bytes: float

    def join_rare(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Join the dimension rows with rare keys. This evaluates the facts twice."""
        keys = [self.side.key]
        candidates, others = split_by_bloom_filter(
            facts, self.rare, keys, self.rare_count, self.sieve_bytes
        )
        if self.side.how == "inner":
            others, _ = split_by_bloom_filter(
                others, self.popular, keys, self.popular_count, self.sieve_bytes
            )
        # Use a left join to keep facts whose popular keys are Bloom filter false positives.
        rare_side = replace(self.side, rows=self.rare, how="left")
        return union_all(
            [others, salted_join(candidates, rare_side, self.hot, spread_by)]
        )

    def join_popular(self, facts: DataFrame) -> DataFrame:
        """Broadcast-join the popular rows to the output of ``join_rare``, avoiding a shuffle."""
        key = self.side.key
        aliases = {
            name: f"_popular_{name}" for name in self.popular.columns if name != key
        }
        joined = facts.join(
            broadcast(self.popular.withColumnsRenamed(aliases)), key, "left"
        )
        joined = joined.withColumns(
            {name: coalesce(name, aliases[name]) for name in aliases}
        )
        if self.side.how == "inner":
            joined = joined.filter(_MATCHED_COLUMN)
        return joined.drop(_MATCHED_COLUMN, *aliases.values())


def split_by_key_frequency(
    side: JoinSide, keys_from: DataFrame, max_bytes: float
) -> SplitSide:
    """Split off as many of the most frequent keys as can be broadcast within ``max_bytes``.

    ``keys_from`` must contain every key of the facts to be joined. The matching dimension rows are
    materialised in scratch space, and all rows with the same key fall into the same part.
    """
    frequency_bin = f"int({_BINS_PER_DOUBLING} * log2(count(*)))"
    rank = f"{frequency_bin} * {_BUCKETS_PER_BIN} + pmod(hash({side.key}), {_BUCKETS_PER_BIN})"
    ranked = materialised(
        side.rows.join(summarise(keys_from, [side.key], _rank=rank), side.key)
    )

    string_columns = [name for name, dtype in side.rows.dtypes if dtype == "string"]
    fixed_bytes = lit(estimate_hash_table_bytes(1, len(ranked.columns), 0))
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in string_columns), fixed_bytes
    )
    totals = summarise(ranked, ["_rank"], row_count="count(*)", size=F.sum(row_bytes))
    rank_stats = sorted(totals.collect(), reverse=True)
    budget_bytes = max_bytes * (1 - 2 * _BLOOM_FILTER_FRACTION)
    cutoff = sum(
        size <= budget_bytes for size in accumulate(row.size for row in rank_stats)
    )
    is_rare = col("_rank") <= max(
        (row["_rank"] for row in rank_stats[cutoff:]), default=-1
    )

    flagged = ranked.withColumn(_MATCHED_COLUMN, lit(True))
    return SplitSide(
        side,
        popular=flagged.filter(~is_rare).drop("_rank"),
        popular_count=sum(row.row_count for row in rank_stats[:cutoff]),
        rare=flagged.filter(is_rare).drop("_rank"),
        rare_count=sum(row.row_count for row in rank_stats[cutoff:]),
        hot=find_hot_keys(keys_from, [side.key])[side.key],
        sieve_bytes=max_bytes * _BLOOM_FILTER_FRACTION,
    )
