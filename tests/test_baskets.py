"""Compare basket statistics with brute force, using chunks small enough to cover all code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from shelfmill.operators import pagerank
from shelfmill.operators.baskets import Baskets, find_frequent_itemsets
from shelfmill.operators.frames import create_literal_df, union_all
from shelfmill.operators.neighbours import count_neighbours
from shelfmill.operators.pagerank import copurchase_pagerank
from shelfmill.reports.baskets import item_copurchase_rank
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    configured,
    get_shuffle_keys,
    run_reference_query,
    collect_tuples,
)


def generate_lines() -> list[tuple]:
    rng = random.Random(11)
    sizes = [40, 30, *[12] * 10, *(rng.randint(1, 5) for _ in range(150))]
    lines = [
        (b, rng.randrange(45)) for b, size in enumerate(sizes) for _ in range(size)
    ]
    return [*lines, (None, 1), (1, None), (500, 99), (0, 98)]


LINES = generate_lines()


def group_items_by_basket(lines) -> list[list[int]]:
    items_by_basket = defaultdict(set)
    for basket, item in lines:
        if basket is not None and item is not None:
            items_by_basket[basket].add(item)
    return [sorted(items) for items in items_by_basket.values()]


def reference_neighbour_counts(lines) -> list[tuple]:
    adjacency = defaultdict(set)
    for items in group_items_by_basket(lines):
        for item in items:
            adjacency[item].update(items)
    return [(item, len(adjacency[item]) - 1) for item in adjacency]


def reference_pagerank(lines, iterations: int) -> list[tuple]:
    weights = Counter(
        pair
        for items in group_items_by_basket(lines)
        for pair in permutations(items, 2)
    )
    degree, weighted_degree = Counter(), Counter()
    for (item, _), weight in weights.items():
        degree[item] += 1
        weighted_degree[item] += weight
    scores = {item: 1 / len(weighted_degree) for item in weighted_degree}
    for _ in range(iterations):
        next_scores = dict.fromkeys(scores, 0.15 / len(scores))
        for (item, neighbour), weight in weights.items():
            next_scores[item] += (
                0.85 * scores[neighbour] * weight / weighted_degree[neighbour]
            )
        scores = next_scores
    return [
        (item, degree[item], weighted_degree[item], scores[item]) for item in scores
    ]


def make_baskets(spark, lines, **limits: int) -> Baskets:
    return Baskets.of(
        create_literal_df(spark, lines, "basket bigint, item bigint"), **limits
    )


LIMITS = {
    "tiled": {"chunk_items": 4, "most_set_aside": 6},
    "set aside": {"chunk_items": 15},
    "ordinary": {},
}


@pytest.fixture(scope="module", params=LIMITS)
def baskets(spark, request):
    return make_baskets(spark, LINES, **LIMITS[request.param])


@pytest.mark.parametrize(("min_count", "max_size"), [(1, 2), (3, 4)])
def test_frequent_itemset_counts_match_brute_force(baskets, min_count, max_size):
    counts = Counter(
        ",".join(map(str, itemset))
        for items in group_items_by_basket(LINES)
        for size in range(1, max_size + 1)
        for itemset in combinations(items, size)
    )
    itemsets_df = union_all(find_frequent_itemsets(baskets, min_count, max_size))
    assert_same_rows(
        itemsets_df.selectExpr(
            "concat_ws(',', CAST(items AS array<string>))", "basket_count"
        ),
        [(items, count) for items, count in counts.items() if count >= min_count],
    )


def test_counts_distinct_neighbours(baskets):
    assert baskets.count == len(group_items_by_basket(LINES))
    assert_same_rows(count_neighbours(baskets), reference_neighbour_counts(LINES))


def test_many_large_baskets_are_counted_exactly_without_broadcasts(spark):
    rng = random.Random(12)
    items = [rng.randrange(-(2**40), 2**40) for _ in range(900)]
    sizes = [*range(11, 81), *[3] * 50]
    lines = [
        (b, item) for b, size in enumerate(sizes) for item in rng.sample(items, size)
    ]
    lines += [(b, item) for b in range(len(sizes)) for item in items[:2]]
    triple_counts = Counter(
        itemset
        for basket in group_items_by_basket(lines)
        for itemset in combinations(basket, 3)
    )
    with configured(spark, NO_BROADCASTS):
        baskets = make_baskets(spark, lines, chunk_items=10)
        assert_same_rows(count_neighbours(baskets), reference_neighbour_counts(lines))
        results = find_frequent_itemsets(baskets, min_count=7, max_size=3)[-1].collect()
    assert {tuple(itemset): count for itemset, count in results} == {
        t: n for t, n in triple_counts.items() if n >= 7
    }


def test_pair_generation_shuffles_small_baskets_once(spark):
    _, pairs_df = find_frequent_itemsets(
        make_baskets(spark, LINES), min_count=2, max_size=2
    )
    assert [keys[0] for keys in get_shuffle_keys(pairs_df)] == ["item_1", "basket"]


def test_pagerank_shuffles_scores_when_too_large_to_broadcast(spark, monkeypatch):
    shuffle_keys = []
    original_materialised = pagerank.materialised
    monkeypatch.setattr(
        pagerank,
        "materialised",
        lambda df: shuffle_keys.append(get_shuffle_keys(df))
        or original_materialised(df),
    )
    copurchase_pagerank(make_baskets(spark, LINES), 1, 0.85, most_broadcast_items=0)
    assert shuffle_keys[-1] == [["item"], ["basket"], ["_salt", "item"]]


@pytest.mark.parametrize("most_broadcast_items", [0, 1000])
def test_pagerank_matches_edge_list_reference(baskets, most_broadcast_items):
    expected = [
        (item, weighted_degree, score)
        for item, _, weighted_degree, score in reference_pagerank(LINES, 3)
    ]
    assert_same_rows(
        copurchase_pagerank(baskets, 3, 0.85, most_broadcast_items), expected
    )


def test_oversized_baskets_avoid_full_pair_expansion(spark):
    """Generating all item pairs for any one of these baskets would produce five billion rows."""
    unique_items_df = spark.range(10, 500_010).selectExpr(
        "id % 5 AS basket", "id AS item"
    )
    shared_items_df = spark.range(15).selectExpr("id % 5 AS basket", "id div 5 AS item")
    oversized_baskets = Baskets.of(unique_items_df.union(shared_items_df))
    _, pairs_df = find_frequent_itemsets(oversized_baskets, min_count=3, max_size=2)
    expected = [(*pair, 5) for pair in combinations(range(3), 2)]
    assert_same_rows(
        pairs_df.selectExpr("items[0]", "items[1]", "basket_count"), expected
    )
    degree_histogram_df = (
        count_neighbours(oversized_baskets).groupBy("neighbour_count").count()
    )
    assert_same_rows(degree_histogram_df, [(100_002, 500_000), (500_002, 3)])


def test_pagerank_excludes_isolated_items(spark):
    single_item_baskets = make_baskets(spark, [(1, 1), (1, 1), (2, 2)], chunk_items=4)
    assert copurchase_pagerank(single_item_baskets, 3, 0.85).isEmpty()


def test_copurchase_rank_matches_reference_for_store_tickets(spark, rough_dir):
    lines = collect_tuples(
        run_reference_query(rough_dir, "basket_members").select(["basket", "item"])
    )
    assert_same_rows(
        item_copurchase_rank(spark, rough_dir), reference_pagerank(lines, 20)
    )
