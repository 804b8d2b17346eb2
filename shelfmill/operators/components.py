"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path
lengths shrink geometrically and the number of edges never grows.
"""

from pyspark.sql import DataFrame

from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import with_group_aggregate
from shelfmill.sources.scratch import materialised


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has undirected (``node``, ``other``) pairs. Roots and isolated nodes are omitted from
    the result.
    """
    canonical_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialised(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialised(_small_star(_large_star(edges)))
    return edges.selectExpr("node", "other AS root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "node", "min", "other", "least_other", spread_by="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, least_other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "if(other = least_other, node, other) AS node", "least_other AS other"
    )
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = summarise(
        _symmetrise_edges(edges), ["node"], degree="count(*)", least_other="min(other)"
    )
    return nodes.filter("least_other < node AND degree > 1").isEmpty()
