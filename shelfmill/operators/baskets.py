"""Exact co-occurrence statistics over baskets of any size.

Generating item pairs is quadratic in basket size, so one catch-all ticket could dominate the
runtime. The largest baskets (``set_aside``) are therefore encoded as bitmasks: each item has one
bit per such basket that contains it, and the bits shared by an itemset give its exact support
among them. A regular basket is collected into one sorted array and paired locally. Other large
baskets are split into chunks that are joined pairwise, so row and task sizes stay bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from shelfmill.operators.frames import get_shuffle_partitions, summarise
from shelfmill.operators.joins import (
    JoinSide,
    fits_broadcast,
    join_side,
    build_join_side,
)
from shelfmill.sources.scratch import materialised

CHUNK_ITEMS = 256
MAX_LARGE_BASKETS = 62


@dataclass(frozen=True)
class Baskets:
    """Baskets of items, materialised for reuse.

    Attributes:
        members: The distinct (``basket``, ``item``) pairs.
        count: The number of baskets.
        large: The ``basket`` and ``size`` of multi-chunk baskets, or None if there are none.
        set_aside: The ids of the largest of these, which are bitmask-encoded, by descending size.
    """

    members: DataFrame
    count: int
    chunk_items: int
    large: DataFrame | None = None
    set_aside: tuple[int, ...] = ()

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        chunk_items: int = CHUNK_ITEMS,
        most_set_aside: int = MAX_LARGE_BASKETS,
    ) -> Baskets:
        """Build baskets from lines with integer ``basket`` and ``item`` columns, ignoring nulls."""
        members = materialised(
            lines.filter("basket IS NOT NULL AND item IS NOT NULL").distinct()
        )
        sizes = summarise(members, ["basket"], size="count(*)")
        count, max_basket_size = sizes.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()
        if max_basket_size <= chunk_items:
            return cls(members, count, chunk_items)
        large = materialised(sizes.filter(f"size > {chunk_items}"))
        largest = large.orderBy(desc("size"), "basket").take(most_set_aside)
        return cls(
            members, count, chunk_items, large, tuple(row.basket for row in largest)
        )

    @property
    def bit(self) -> Column:
        """The mask bit of a row's basket (lowest for the largest), or 0 if not in ``set_aside``."""
        bits = (
            when(col("basket") == key, 1 << i) for i, key in enumerate(self.set_aside)
        )
        return coalesce(*bits, lit(0).cast("long"))

    @property
    def items(self) -> DataFrame:
        """One row per ``item``, with its ``basket_count`` and ``mask`` of ``set_aside`` baskets."""
        return summarise(
            self.members, ["item"], basket_count="count(*)", mask=bit_or(self.bit)
        )

    def with_chunks(self, members: DataFrame) -> DataFrame:
        """Add ``chunks``, the number of chunks per basket needed for this subset of members."""
        if self.large is None:
            return members.withColumn("chunks", lit(1))
        members = materialised(members)
        chunk_counts = summarise(
            members, ["basket"], chunks=f"int(ceil(count(*) / {self.chunk_items}))"
        )
        chunked_side = build_join_side(
            materialised(chunk_counts.filter("chunks > 1")), "basket", "left"
        )
        return join_side(members, chunked_side, spread_by=["item"]).fillna(
            {"chunks": 1}
        )


def collect_chunks(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Hash each group into ``chunks`` and collect ``columns`` as sorted ``entries`` per chunk."""
    chunk_expr = f"int(pmod(xxhash64({columns[0]}), chunks)) AS chunk"
    entries_expr = f"sort_array(collect_list(struct({', '.join(columns)})))"
    # Chunks fan out into many more rows, so their partitions must not be coalesced by input size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.selectExpr("*", chunk_expr).repartition(
        num_partitions, *group_keys, "chunk"
    )
    return summarise(
        partitioned, [*group_keys, "chunks", "chunk"], entries=entries_expr
    )


def join_chunk_pairs(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Pair every left chunk with every right chunk in the same group.

    The right side's ``chunk`` and ``entries`` are renamed to ``other_chunk`` and ``others``.
    """
    all_chunk_ids = "explode(sequence(0, chunks - 1))"
    join_keys = [*group_keys, "chunk", "other_chunk"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.selectExpr("*", f"{all_chunk_ids} AS other_chunk")
    right = right.selectExpr(
        *group_keys,
        "chunk AS other_chunk",
        "entries AS others",
        f"{all_chunk_ids} AS chunk",
    )
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )


def _extend_itemsets(
    itemsets: DataFrame, prefix: Sequence[str], next_column: str, is_chunked: bool
) -> DataFrame:
    """Merge each pair of itemsets in a basket that differ only in their last ``item``.

    The smaller last item becomes ``next_column`` and the larger one is the new ``item``.
    """
    group_keys = ["basket", *prefix]
    chunks = collect_chunks(itemsets, group_keys, ["item", "mask"])
    pairs = chunks.selectExpr("*", "posexplode(entries) AS (place, one)").selectExpr(
        *group_keys, "chunks", "one", "explode(slice(entries, 1, place)) AS other"
    )
    if is_chunked:
        multi_chunk = chunks.filter("chunks > 1")
        chunk_pairs = join_chunk_pairs(multi_chunk, multi_chunk, group_keys).filter(
            "chunk < other_chunk"
        )
        cross_chunk = chunk_pairs.selectExpr("*", "explode(entries) AS one")
        pairs = pairs.union(
            cross_chunk.selectExpr(*group_keys, "chunks", "one", "explode(others)")
        )
    return pairs.selectExpr(
        *group_keys,
        "chunks",
        f"least(one.item, other.item) AS {next_column}",
        "greatest(one.item, other.item) AS item",
        "one.mask & other.mask AS mask",
    )


def _filter_itemsets(itemsets: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep the itemsets in ``allowed``. The join is skewed when some occur in most baskets."""
    join_key = struct(*allowed.columns).alias("listed")
    side = JoinSide(
        allowed.select(join_key), "listed", "left_semi", fits_broadcast(allowed)
    )
    return join_side(itemsets.select("*", join_key), side, spread_by=["basket"]).drop(
        "listed"
    )


def find_frequent_itemsets(
    baskets: Baskets, min_count: int, max_size: int
) -> list[DataFrame]:
    """Find the itemsets that occur in at least ``min_count`` baskets.

    Returns one DataFrame per size from 1 to ``max_size``, with ``items``, an ascending array, and
    the exact ``basket_count``. As in Apriori, a candidate is only generated from two frequent
    itemsets of the previous size.

    A frequent itemset that occurs in no regular basket is generated from the smallest
    bitmask-encoded basket containing it, and all its items also occur in ``min_count - 1`` larger
    ones. So only such items are paired in a bitmask-encoded basket, and none in the very largest.
    """
    frequent = materialised(baskets.items.filter(f"basket_count >= {min_count}"))
    results = [frequent.selectExpr("array(item) AS items", "basket_count")]
    is_regular = baskets.bit == 0
    larger_basket_count = bit_count(col("mask").bitwiseAND(baskets.bit - 1))
    members = join_side(
        baskets.members,
        build_join_side(frequent.select("item", "mask"), "item"),
        ["basket"],
    )
    candidates = baskets.with_chunks(
        members.filter(is_regular | (larger_basket_count >= min_count - 1))
    )

    basket_count = count_if(is_regular) + bit_count("mask")
    prefix: list[str] = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(
            candidates, prefix, f"item_{size - 1}", is_chunked=baskets.large is not None
        )
        prefix = [*prefix, f"item_{size - 1}"]
        item_columns = [*prefix, "item"]
        counts = summarise(
            candidates, [*item_columns, "mask"], basket_count=basket_count
        )
        frequent = counts.filter(f"basket_count >= {min_count}").drop("mask")
        if size < max_size:
            frequent = materialised(frequent)
            candidates = materialised(
                _filter_itemsets(candidates, frequent.select(item_columns))
            )
        results.append(
            frequent.selectExpr(
                f"array({', '.join(item_columns)}) AS items", "basket_count"
            )
        )
    return results
