"""Link similar members within groups, without materialising all pairs or capping group size.

Only connected components are needed, so two members are compared only if they are not yet
connected, and each member emits one edge. Each group is hash-partitioned into blocks of bounded
size, and the member with the smallest id is replicated to every block as a pivot. Members connected
to the pivot within a block are also connected across blocks, which resolves a dense group in linear
time. Unresolved members are then compared with every other block of their group, so that no edge is
missed. This is quadratic for a sparse group, whose unresolved members fill more than one block, so
callers can optionally regroup the members of such groups instead.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfmill.llm.arrays import (
    rebatch_by_size,
    offsets_to_segment_ids,
    find_run_offsets,
    rebatch_by_key,
)
from shelfmill.llm.lookups import join_groups
from shelfmill.operators.frames import union_all
from shelfmill.sources.scratch import materialised

# Takes a record batch and returns a vectorised predicate over pairs of its row indices.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_UNRESOLVED_CONDITION = "root != pivot"


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: PairPredicateFactory,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the components of matching pairs within groups.

    Args:
        members: ``group``, ``id`` and ``share``, the fraction of a block that the member occupies.
        payloads: The columns that the predicate reads, keyed by ``id``, with the widest one last.
        regroup: Takes the ``id`` of all members of sparse groups and returns the ``members`` of the
            replacement groups.
    """
    groups = materialised(
        members.groupBy("group")
        .agg(
            F.count("*").alias("members"),
            F.min("id").alias("pivot"),
            _block_count().alias("blocks"),
        )
        .filter("members > 1")
    )
    block_ids = when(col("id") == col("pivot"), _all_block_ids("blocks")).otherwise(
        array(_assigned_block_id("blocks"))
    )
    tiles = (
        join_groups(members, groups, ["group"], ["id"])
        .withColumn("block", explode(block_ids))
        .withColumns(
            {"tile": xxhash64("group", "block"), "root": col("id"), "side": col("id")}
        )
    )
    block_roots = materialised(
        _resolve_tile_roots(tiles.drop("members"), payloads, make_predicate).drop(
            "tile", "side"
        )
    )

    multi_block = block_roots.filter("blocks > 1")
    if multi_block.filter(_UNRESOLVED_CONDITION).isEmpty():
        return _roots_to_edges(block_roots)

    multi_block = _with_unresolved_block_count(multi_block)
    should_regroup = (col("parties") > 1) & lit(regroup is not None)
    retained = multi_block.filter(~should_regroup)
    to_regroup = multi_block.filter(should_regroup)
    cross_block_roots = _resolve_tile_roots(
        _build_cross_block_tiles(retained), payloads, make_predicate
    )
    edges = union_all(
        map(
            _roots_to_edges,
            (block_roots.filter("blocks = 1"), retained, cross_block_roots),
        )
    )
    if to_regroup.isEmpty():
        return edges
    regrouped = regroup(materialised(to_regroup.select("id").distinct()))
    return edges.union(find_spanning_edges(regrouped, payloads, make_predicate))


def _with_unresolved_block_count(multi_block: DataFrame) -> DataFrame:
    """Add ``parties``, the number of blocks needed to hold each group's unresolved members."""
    groups = materialised(
        multi_block.withColumn(
            "share", when(expr(_UNRESOLVED_CONDITION), col("share")).otherwise(0)
        )
        .groupBy("group")
        .agg(F.count("*").alias("members"), _block_count().alias("parties"))
    )
    return materialised(join_groups(multi_block, groups, ["group"], ["id", "block"]))


def _build_cross_block_tiles(multi_block: DataFrame) -> DataFrame:
    """Build tiles that pair a block of unresolved members (``party``) with a block of its group."""
    rows = multi_block.filter("parties > 0")
    block_members = rows.withColumn(
        "party", explode(_all_block_ids("parties"))
    ).withColumn("side", lit(0))
    unresolved_members = (
        rows.filter(_UNRESOLVED_CONDITION)
        .withColumn(
            "block", explode(array_except(_all_block_ids("blocks"), array("block")))
        )
        .withColumns({"party": _assigned_block_id("parties"), "side": lit(1)})
    )
    tile_id = xxhash64("group", "block", "party").alias("tile")
    return block_members.unionByName(unresolved_members).select(
        tile_id, "id", "root", "side"
    )


def _block_count() -> Column:
    return ceil(F.sum(when(col("share") > 1, 1.0).otherwise(col("share"))))


def _all_block_ids(count_column: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_column) - 1)


def _assigned_block_id(count_column: str) -> Column:
    return pmod(xxhash64("id"), col(count_column))


def _roots_to_edges(settled: DataFrame) -> DataFrame:
    return settled.filter("id != root").selectExpr("id AS node", "root AS other")


def _resolve_tile_roots(
    tiles: DataFrame, payloads: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Set each row's ``root`` to the minimum of its connected component within its ``tile``."""
    columns = [name for name in tiles.columns if name != "root"]
    widest_column = payloads.columns[-1]

    def resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(rebatch_by_size(batches, widest_column), "tile"):
            tile, root, side = (
                batch[name].to_numpy() for name in ("tile", "root", "side")
            )
            min_roots = root[
                _find_tile_components(tile, root, side, make_predicate(batch))
            ]
            yield batch.select(columns).append_column("root", pa.array(min_roots))

    sorted_tiles = (
        tiles.join(payloads, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "root")
    )
    return sorted_tiles.mapInArrow(
        resolve_roots, tiles.select(*columns, "root").schema.toNullable()
    )


def _find_tile_components(
    tile: np.ndarray, root: np.ndarray, side: np.ndarray, is_match: Callable
) -> np.ndarray:
    """Return the first row index of each row's component. Rows must be sorted by tile and root.

    Vectorised across tiles: each row is compared with later rows at increasing distances, skipping
    pairs that are on the same side or already connected. Fully connected tiles stop early.
    """
    tile_offsets = find_run_offsets(tile)
    tile_indices = offsets_to_segment_ids(tile_offsets)
    starts = tile_offsets[tile_indices]
    ends = tile_offsets[tile_indices + 1]
    component_offsets = np.union1d(tile_offsets, find_run_offsets(root))
    parents = component_offsets[offsets_to_segment_ids(component_offsets)]
    active = np.arange(len(tile))
    for distance in count(1):
        active = active[active + distance < ends[active]]
        if not len(active):
            return parents
        candidates = active + distance
        left = active[
            (parents[active] != parents[candidates])
            & (side[active] != side[candidates])
        ]
        if len(left) and len(left := left[is_match(left, left + distance)]):
            parents = _union_components(parents, left, left + distance)
            is_disconnected = np.logical_or.reduceat(
                parents != starts, tile_offsets[:-1]
            )
            active = active[is_disconnected[tile_indices[active]]]


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (parents[left] != parents[right]).any():
        roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents
