"""PageRank over the item co-purchase graph, without materialising its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from shelfmill.operators.baskets import Baskets
from shelfmill.operators.frames import get_shuffle_partitions, summarise, union_all
from shelfmill.operators.joins import KeySalter, find_hot_keys, with_group_aggregate
from shelfmill.sources.scratch import materialised

MAX_BROADCAST_ITEMS = 2_000_000
_CHECKPOINT_INTERVAL = 4
_MIN_BASKETS_PER_TASK = 10_000


def copurchase_pagerank(
    baskets: Baskets,
    iterations: int,
    damping: float,
    most_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Compute item PageRank, weighting each edge by the number of baskets its two items share.

    Returns ``item``, ``strength`` (its weighted degree) and ``score``. From each of its baskets,
    an item receives the total contribution of all members minus its own. An iteration is therefore
    linear in the number of lines, regardless of basket size.

    If the scores can be broadcast, members stay partitioned by basket. Otherwise they are cached
    by salted item, so the scores are shuffled to them and only the per-basket sums shuffle members.
    """
    parts = _split_members_by_basket_size(baskets)
    for part in parts:
        part.persist()
    try:
        items = materialised(
            summarise(union_all(parts), ["item"], strength="sum(size - 1)")
        )
        item_count = items.count()
        salter = None
        if item_count > most_broadcast_items:
            salter = KeySalter("item", find_hot_keys(baskets.members, ["item"])["item"])
            parts = [_cache_by_item(part, salter) for part in parts]

        uniform_score = 1 / max(item_count, 1)
        new_score = (1 - damping) * uniform_score + damping * expr(
            "sum(sent_by_all - sent)"
        )
        # Checkpoint every iteration if the scores are read twice, or if the join shuffles them,
        # so that losing shuffle output costs only one iteration.
        checkpoint_interval = 1 if salter or len(parts) > 1 else _CHECKPOINT_INTERVAL
        scores = items.withColumn("score", lit(uniform_score))
        for remaining in reversed(range(iterations if item_count else 0)):
            contribs = _compute_contributions(
                parts, scores.selectExpr("item", "score / strength AS sent"), salter
            )
            scores = summarise(
                contribs, ["item"], strength="sum(size - 1)", score=new_score
            )
            if remaining % checkpoint_interval == 0:
                scores = materialised(scores)
        return scores
    finally:
        for part in parts:
            part.unpersist()


def _split_members_by_basket_size(baskets: Baskets) -> list[DataFrame]:
    """Split the members of regular baskets from those of any large ones, adding basket ``size``.

    Single-item baskets are dropped. The regular members are partitioned and sorted by basket.
    """
    members, large = baskets.members, []
    if baskets.large is not None:
        large = [materialised(members.join(baskets.large, "basket"))]
        members = members.join(baskets.large, "basket", "left_anti")
    max_partitions = get_shuffle_partitions(members.sparkSession)
    partitions = min(baskets.count // _MIN_BASKETS_PER_TASK + 1, max_partitions)
    size = "count(*) OVER (PARTITION BY basket) AS size"
    return [
        members.repartition(partitions, "basket")
        .selectExpr("*", size)
        .filter("size > 1"),
        *large,
    ]


def _cache_by_item(members: DataFrame, salter: KeySalter) -> DataFrame:
    """Replace the members' cache with one partitioned and sorted for the join with the scores."""
    partitions = get_shuffle_partitions(members.sparkSession)
    salted = salter.deal(members.unpersist(), ["basket"]).repartition(
        partitions, *salter.join_keys
    )
    cached = salted.sortWithinPartitions(*salter.join_keys).persist()
    # Spark only uses a cache's partitioning once the cache is materialised.
    cached.count()
    return cached


def _compute_contributions(
    parts: list[DataFrame], outgoing: DataFrame, salter: KeySalter | None
) -> DataFrame:
    """Add each member's contribution (``sent``) and its basket's total (``sent_by_all``)."""
    scores = salter.copy(outgoing).hint("merge") if salter else broadcast(outgoing)
    regular, *large = (
        part.join(scores, salter.join_keys if salter else "item") for part in parts
    )
    contribs = [
        regular.selectExpr("*", "sum(sent) OVER (PARTITION BY basket) AS sent_by_all")
    ]
    contribs += [
        with_group_aggregate(part, "basket", "sum", "sent", "sent_by_all", "item")
        for part in large
    ]
    return union_all(contribs)
