import random
from operator import mul

import pytest
from pyspark.sql.functions import col

from shelfmill.llm.top_k import quantise, top_inner_products
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import with_clashing_columns


def search(spark, queries, rows, k, **options):
    dfs = (
        with_clashing_columns(
            create_literal_df(
                spark, data, "vec_id long, vector array<long>"
            ).repartition(2)
        )
        for data in (queries, rows)
    )
    return sorted(map(tuple, top_inner_products(*dfs, k, **options).collect()))


def brute_force(queries, rows, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(mul, query, vector)), i) for i, vector in rows if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("spread", "options"),
    [(1, {"lists": 3}), (300, {"block_bytes": 1500}), (1 << 29, {"lists": 1})],
)
def test_ties_blocks_and_large_scores_match_brute_force(spark, spread, options):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(9000)]
    rows = [(vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(9000)]
    queries = rows[::500]
    assert search(spark, queries, rows, 5, **options) == brute_force(queries, rows, 5)


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = [(1, [-2, -3]), (2, [5]), (3, []), (4, [1, 1, 9]), (5, [0, 0])]
    dirty = [
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [1 << 40, 1]),
        valid[1],
        valid[1],
    ]
    assert search(spark, valid + dirty, valid + dirty, 5) == brute_force(
        valid, valid, 5
    )
    assert search(spark, valid + dirty, valid + dirty, 2) == brute_force(
        valid, valid, 2
    )


def test_vectors_with_same_query_id_can_span_multiple_blocks(spark):
    rng = random.Random(7)
    rows = [(vec_id, [rng.randint(-99, 99) for _ in range(4)]) for vec_id in range(90)]
    queries = [(0, vector) for _, vector in rows[:30]]
    best_scores = sorted(
        (-max(sum(map(mul, query, vector)) for _, query in queries), i)
        for i, vector in rows[1:]
    )
    expected = [
        (0, rank, i, -score) for rank, (score, i) in enumerate(best_scores[:5], 1)
    ]
    assert search(spark, queries, rows, 5, block_bytes=1600) == expected


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []


def test_quantise_rounds_down_and_nulls_non_finite_values(spark):
    vector = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = create_literal_df(spark, [(vector,)], "embedding array<float>")
    assert df.select(quantise(col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
