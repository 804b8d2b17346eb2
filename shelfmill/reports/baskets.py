"""Market basket analysis. A basket is the distinct items of a store ticket, with no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.reporting import ratio
from shelfmill.operators.baskets import Baskets, find_frequent_itemsets
from shelfmill.operators.frames import union_all
from shelfmill.operators.neighbours import count_neighbours
from shelfmill.operators.pagerank import copurchase_pagerank
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import STORE_SALES


def _read_store_baskets(lake: Lake) -> Baskets:
    sales_df = lake.silver(STORE_SALES)
    return Baskets.of(
        sales_df.selectExpr("ss_ticket_number AS basket", "ss_item_sk AS item")
    )


def basket_pairs(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    min_baskets: int = 3,
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected for independent items.
    """
    baskets = _read_store_baskets(Lake(spark, source_dir, silver_dir))
    items_df, pairs_df = find_frequent_itemsets(baskets, min_baskets, max_size=2)
    lift_expr = f"double(pair_count) * {baskets.count} / (double(count_a) * count_b)"
    return (
        pairs_df.selectExpr(
            "items[0] AS item_a", "items[1] AS item_b", "basket_count AS pair_count"
        )
        .join(
            items_df.selectExpr("items[0] AS item_a", "basket_count AS count_a"),
            "item_a",
        )
        .join(
            items_df.selectExpr("items[0] AS item_b", "basket_count AS count_b"),
            "item_b",
        )
        .selectExpr(
            "item_a",
            "item_b",
            "pair_count",
            "count_a",
            "count_b",
            f"{lift_expr} AS lift",
        )
    )


def frequent_itemsets(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    min_baskets: int = 5,
    one_basket_in: int = 5000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` items, as candidates for bundles.

    An itemset needs at least ``min_baskets`` baskets and support of at least ``1 / one_basket_in``.
    """
    baskets = _read_store_baskets(Lake(spark, source_dir, silver_dir))
    min_count = max(min_baskets, (baskets.count + one_basket_in - 1) // one_basket_in)
    _, *itemset_dfs = find_frequent_itemsets(baskets, min_count, max_size)
    return union_all(itemset_dfs).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS item_set",
        "size(items) AS set_size",
        "basket_count",
        f"{ratio('basket_count', str(baskets.count))} AS support",
    )


def item_copurchase_rank(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph. The scores sum to 1.

    ``score`` is PageRank, with edges weighted by the number of baskets containing both items.
    ``neighbour_count`` is an item's degree and ``strength`` is the sum of its edge weights.
    """
    baskets = _read_store_baskets(Lake(spark, source_dir, silver_dir))
    return (
        copurchase_pagerank(baskets, iterations, damping)
        .join(count_neighbours(baskets), "item")
        .selectExpr("item AS item_sk", "neighbour_count", "strength", "score")
    )
