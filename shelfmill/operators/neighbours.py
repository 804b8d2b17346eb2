"""Exact counts of the distinct items that co-occur with each item, for baskets of any size.

Neighbours in the largest baskets are counted from membership bitmasks alone. All other baskets are
encoded as bitmaps of 64-bit words, and an item's neighbour bitmap is the union of its baskets'
bitmaps. The items of a large basket get adjacent bit positions, so its words are dense and it
costs 1/64 as much as enumerating its pairs.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, lit

from shelfmill.operators.baskets import Baskets, join_chunk_pairs, collect_chunks
from shelfmill.operators.frames import create_literal_df, summarise, union_all
from shelfmill.operators.joins import join_side, build_join_side
from shelfmill.operators.ordering import with_running_totals
from shelfmill.sources.scratch import materialised

# Limit the mask width, because counts are held in an array with one entry per possible mask.
_MASK_BITS = 16


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return each ``item`` with the exact ``neighbour_count`` of other items in its baskets."""
    baskets = replace(baskets, set_aside=baskets.set_aside[:_MASK_BITS])
    items = materialised(_assign_bit_positions(baskets))
    bitmaps = _build_neighbour_bitmaps(baskets, items)
    if baskets.set_aside:
        bitmaps = _exclude_masked_neighbours(bitmaps, items, len(baskets.set_aside))
    mask_counts = items.join(
        broadcast(_count_items_by_mask_overlap(items, len(baskets.set_aside))), "mask"
    )
    partial_counts = union_all(
        [
            mask_counts.select("item", "found"),
            bitmaps.selectExpr("item", "bit_count(bits) AS found"),
        ]
    )
    return summarise(partial_counts, ["item"], neighbour_count="sum(found) - 1")


def _assign_bit_positions(baskets: Baskets) -> DataFrame:
    """Return each ``item`` with its ``mask`` and its bitmap position (``word`` and ``bit``)."""
    numbered = baskets.items.withColumn("number", col("item"))
    if baskets.large is not None:
        unmasked_large = build_join_side(
            baskets.large.filter(baskets.bit == 0), "basket", "left"
        )
        primary_baskets = summarise(
            join_side(baskets.members, unmasked_large, ["item"]),
            ["item"],
            mask=bit_or(baskets.bit),
            home="coalesce(max(if(size > 0, struct(size, basket), NULL)).basket, 0)",
        )
        one_group = materialised(primary_baskets.withColumn("everything", lit(0)))
        numbered = with_running_totals(
            one_group, "everything", ["home", "item"], sums={"number": "1"}
        )
    return numbered.selectExpr(
        "item",
        "mask",
        "shiftright(number, 6) AS word",
        "shiftleft(1L, int(number & 63)) AS bit",
    )


def _build_neighbour_bitmaps(baskets: Baskets, items: DataFrame) -> DataFrame:
    """Return neighbour ``bits`` by ``item`` and ``word``, excluding the ``set_aside`` baskets."""
    members = join_side(
        baskets.members.filter(baskets.bit == 0),
        build_join_side(items, "item"),
        ["basket"],
    )
    members = baskets.with_chunks(members)
    small = collect_chunks(
        members.filter("chunks = 1"), ["basket"], ["item", "mask", "word", "bit"]
    )
    pairs = small.selectExpr("entries", "explode(entries) AS own").selectExpr(
        "own.item", "own.mask", "explode(entries) AS other"
    )
    bitmaps = pairs.selectExpr("item", "mask", "other.word", "other.bit AS bits")
    if baskets.large is not None:
        large = materialised(members.filter("chunks > 1"))
        words = summarise(large, ["basket", "chunks", "word"], bits="bit_or(bit)")
        chunk_pairs = join_chunk_pairs(
            collect_chunks(large, ["basket"], ["item", "mask"]),
            collect_chunks(words, ["basket"], ["word", "bits"]),
            ["basket"],
        )
        large_bitmaps = chunk_pairs.selectExpr("inline(entries)", "others").selectExpr(
            "item", "mask", "inline(others)"
        )
        bitmaps = bitmaps.union(large_bitmaps)
    return summarise(bitmaps, ["item", "mask", "word"], bits="bit_or(bits)")


def _exclude_masked_neighbours(
    bitmaps: DataFrame, items: DataFrame, mask_bits: int
) -> DataFrame:
    """Clear the ``bits`` of neighbours that also share a ``set_aside`` basket with the item."""
    aggs = {f"held_{n}": f"bit_or(bit * getbit(mask, {n}))" for n in range(mask_bits)}
    mask_side = build_join_side(
        materialised(summarise(items, ["word"], **aggs)), "word"
    )
    excluded_bits = " | ".join(
        f"held_{n} * getbit(mask, {n})" for n in range(mask_bits)
    )
    joined = join_side(
        bitmaps if mask_side.small else materialised(bitmaps), mask_side, ["item"]
    )
    return joined.selectExpr("item", f"bits & ~({excluded_bits}) AS bits")


def _count_items_by_mask_overlap(items: DataFrame, mask_bits: int) -> DataFrame:
    """For each distinct ``mask``, count the items whose mask overlaps it, as ``found``."""
    counts = np.zeros(1 << mask_bits, dtype=np.int64)
    for mask, count in items.filter("mask > 0").groupBy("mask").count().collect():
        counts[mask] = count
    # Sum over subsets: a cumulative sum along every bit counts the items with a submask of each
    # mask. Reversing the array gives the same for its complement: the items with a disjoint mask.
    subset_counts = counts.reshape([2] * mask_bits)
    for axis in range(mask_bits):
        subset_counts = subset_counts.cumsum(axis)
    overlap_counts = counts.sum() - subset_counts.ravel()[::-1]
    rows = [(int(mask), int(overlap_counts[mask])) for mask in np.flatnonzero(counts)]
    return create_literal_df(
        items.sparkSession, [(0, 0), *rows], "mask bigint, found bigint"
    )
