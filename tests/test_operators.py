"""Tests comparing skew-tolerant operators with brute-force Python implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfmill.operators.components import connected_components
from shelfmill.operators.dedupe import deduplicate_by_key
from shelfmill.operators.frames import create_literal_df
from shelfmill.operators.frequent import find_frequent_values
from shelfmill.operators.intervals import with_valid_version
from shelfmill.operators.joins import (
    JoinSide,
    join_large_dimensions,
    with_group_aggregate,
)
from shelfmill.operators.ordering import with_running_totals, find_values_at_ranks
from shelfmill.operators.profiling import profile_columns
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    configured,
    get_query_plan,
    collect_tuples,
)

# AQE would otherwise coalesce small inputs into one partition, hiding cross-partition behaviour.
NO_COALESCE_CONF = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def chance():
    return random.Random(5)


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in collect_tuples(df.selectExpr("spark_partition_id()", "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_keeps_all_matches_and_distributes_hot_keys(
    spark, chance, how
):
    fact_rows = [
        (line, chance.choice([1, 1, None, chance.randrange(3000)]))
        for line in range(6000)
    ]
    dim_rows = [(1, "walk-in"), (1, "again"), (None, "keyless")]
    dim_rows += [(key, f"no. {key}") for key in range(2, 2000)]
    side = JoinSide(
        create_literal_df(spark, dim_rows, "key int, name string"),
        "key",
        how,
        small=False,
    )
    joined_df = join_large_dimensions(
        create_literal_df(spark, fact_rows, "line int, key int"), [side], ["line"]
    )

    expected = []
    for line, key in fact_rows:
        names = [
            name for dim_key, name in dim_rows if key is not None and dim_key == key
        ]
        expected += [(key, line, name) for name in names or [None] * (how == "left")]
    assert_same_rows(joined_df, expected)
    assert max_partition_fraction(joined_df) < 0.3


def test_combined_join_on_recurring_keys_matches_sequential_joins(spark, chance):
    keys = [1, 1, 1, 2, 3, 9, None]
    fact_rows = [
        (line, chance.choice(keys), chance.choice(keys)) for line in range(3000)
    ]
    dim_rows = [(1, "a"), (2, "b"), (2, "c"), (3, None), (None, "keyless")]
    sides = [
        JoinSide(
            create_literal_df(spark, dim_rows, f"{role} int, {role}_name string"),
            role,
            how,
            False,
        )
        for role, how in (("payer", "inner"), ("receiver", "left"))
    ]
    fact_df = create_literal_df(spark, fact_rows, "line int, payer int, receiver int")
    joined_df = join_large_dimensions(
        fact_df, sides, ["line"], recurring=["payer", "receiver"]
    )

    def lookup_names(key):
        return [
            name for dim_key, name in dim_rows if key is not None and dim_key == key
        ]

    assert_same_rows(
        joined_df.select(*fact_df.columns, "payer_name", "receiver_name"),
        [
            (n, a, b, x, y)
            for n, a, b in fact_rows
            for x in lookup_names(a)
            for y in lookup_names(b) or [None]
        ],
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_group_aggregate_is_added_to_every_row_without_partition_skew(spark, chance):
    rows = [
        (chance.choice([0, 0, chance.randrange(500)]), value) for value in range(4000)
    ]
    totals = Counter()
    for key, value in rows:
        totals[key] += value
    df = create_literal_df(spark, rows, "key int, value int")
    result_df = with_group_aggregate(
        df, "key", "sum", "value", "total", spread_by="value"
    )
    assert_same_rows(result_df, [(key, value, totals[key]) for key, value in rows])
    assert max_partition_fraction(result_df) < 0.3


def test_deduplicate_by_key_uses_partial_aggregation_before_shuffle(spark):
    rows = [
        (1, None, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, "b"),
        (None, 1, None),
        (None, 0, "x"),
    ]
    df = create_literal_df(spark, rows, "key int, rank int, text string")
    deduplicated_df = deduplicate_by_key(df, ["key"], ["rank"])
    assert_same_rows(deduplicated_df, [(1, 2, "b"), (None, 1, None)])
    assert "Partial" in get_query_plan(deduplicated_df)


@pytest.mark.parametrize("row_count", [0, 1, 3000])
def test_running_totals_handle_skewed_groups_across_partitions(
    spark, chance, row_count
):
    rows = [
        (
            chance.choice([40, 40, chance.randrange(80)]),
            step,
            chance.choice([None, step]),
        )
        for step in range(row_count)
    ]
    expected = []
    totals = Counter()
    previous_notes = {}
    for group, step, note in rows:
        totals[group] += step
        expected.append((group, step, note, totals[group], previous_notes.get(group)))
        previous_notes[group] = note
    chance.shuffle(rows)
    df = create_literal_df(spark, rows, "owner int, step int, note int")
    result_df = with_running_totals(
        df, "owner", ["step"], {"so_far": "step"}, {"last_note": "note"}
    )
    assert_same_rows(result_df, expected)


def test_values_at_ranks_are_exact_despite_ties_and_outliers(spark, chance):
    cents = [chance.choice([0, chance.randrange(-500, 90_000)]) for _ in range(5000)]
    values = sorted(
        Decimal(n).scaleb(-2) for n in [*cents, 10**26, 10**26 + 1, -(10**20)]
    )
    ranks = [1, 2, 1000, 2600, 4000, 4001, len(values) - 1, len(values)]
    df = create_literal_df(spark, [(value,) for value in values], "paid decimal(28,2)")
    actual = find_values_at_ranks(df, "paid", ranks, values[0], values[-1])
    assert actual == [values[rank - 1] for rank in ranks]


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    chain = chance.sample(range(1000), 150)
    edges = [*zip(chain, chain[1:]), *((2500, leaf) for leaf in range(2000, 3000))]
    edges += [
        (chance.randrange(4000, 4300), chance.randrange(4000, 4300)) for _ in range(200)
    ]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    edges_df = create_literal_df(
        spark, [*edges, *edges[:9], (None, 5)], "node bigint, other bigint"
    )
    assert_same_rows(
        connected_components(edges_df), [(n, r) for n, r in roots.items() if n != r]
    )


@pytest.mark.parametrize("few_versions", [3, 1000])
def test_point_in_time_join_handles_overlaps_and_gaps(spark, chance, few_versions):
    def make_random_date():
        return date(2021, 12, 1) + timedelta(days=chance.randrange(150))

    entities = ["crowded"] * 40 + ["a", "a", "a", "b", None]
    versions = []
    for version, entity in enumerate(entities):
        start = chance.choice([make_random_date(), date(2022, 1, 31)])
        end = chance.choice(
            [None, *(start + timedelta(days=n) for n in (0, 1, 3, 9, 40))]
        )
        versions.append((entity, version, start, end))
    events = [
        (entity, make_random_date())
        for entity in ("crowded", "a", "b", "c", None) * 150
    ]

    def find_valid_version(entity, day):
        candidates = [
            (start, version)
            for version_entity, version, start, end in versions
            if entity and version_entity == entity and start <= day <= (end or day)
        ]
        return max(candidates)[1] if candidates else None

    result_df = with_valid_version(
        create_literal_df(spark, events, "entity string, day date"),
        create_literal_df(
            spark,
            versions,
            "entity string, version int, valid_from date, valid_to date",
        ),
        few_versions,
    )
    assert_same_rows(
        result_df, [(*event, find_valid_version(*event)) for event in events]
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 50 = 1 THEN -1 WHEN id % 200 = 2 THEN -2"
    df = spark.range(300_000, numPartitions=5).selectExpr(
        f"{case_expr} ELSE id END AS key"
    )
    ((column, value, estimate, fraction),) = find_frequent_values(
        df, ["key"], 0.01
    ).collect()
    assert (column, value) == ("key", -1)
    assert estimate == pytest.approx(4000, abs=300)
    assert fraction == estimate / 300_000


def test_numeric_columns_and_their_string_casts_have_equal_profiles(spark):
    numeric_df = create_literal_df(
        spark,
        [
            (-(2**63), Decimal("-0.05"), None, 63),
            (2**63 - 1, Decimal("0.07"), None, 64),
            (None, Decimal("0.07"), None, -1),
            (0, None, None, -65),
        ],
        "key bigint, paid decimal(7,2), unused int, units int",
    )
    string_df = numeric_df.selectExpr(
        *(f"string({name}) AS {name}" for name in numeric_df.columns)
    )
    expected = [
        ("key", 4, 1, 3, 20),
        ("paid", 4, 1, 2, 5),
        ("unused", 4, 4, 0, None),
        ("units", 4, 0, 4, 3),
    ]
    for df in (numeric_df, string_df):
        assert_same_rows(profile_columns({"sample": df}).drop("table_name"), expected)
    empty_profile_df = profile_columns({"sample": numeric_df.limit(0)}).drop(
        "table_name"
    )
    assert_same_rows(
        empty_profile_df, [(name, 0, 0, 0, None) for name in numeric_df.columns]
    )
