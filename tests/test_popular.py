"""Tests for joins that broadcast only a dimension's most frequently referenced keys."""

import pytest

from shelfmill.operators.joins import JoinSide, estimate_hash_table_bytes
from shelfmill.operators.popular import split_by_key_frequency
from tests.support import assert_same_rows, configured


@pytest.fixture
def facts(spark):
    """Yield a fact table with half its rows on ten hot keys, plus null and unmatched keys."""
    key_expr = (
        "CASE WHEN id % 97 = 0 THEN NULL WHEN id < 3000 THEN id % 10 ELSE id % 1500 END"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(6000).selectExpr(f"string({key_expr}) AS key", "id AS line")


@pytest.fixture
def dimension(spark):
    """Return a dimension table with duplicate keys, null keys and null values."""
    key_expr = "if(id % 101 = 100, NULL, if(id < 1200, id, id * 7 % 1200))"
    return spark.range(1600).selectExpr(
        f"string({key_expr}) AS key", "nullif(id % 9, 0) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_bytes", [1, 25_000, 10**7])
def test_split_join_matches_regular_join(facts, dimension, how, most_bytes):
    split = split_by_key_frequency(
        JoinSide(dimension, "key", how, small=False), facts, most_bytes
    )
    joined_df = split.join_popular(split.join_rare(facts, ["line"]))
    assert_same_rows(joined_df, facts.join(dimension, "key", how).toArrow())


def test_hot_keys_are_broadcast_within_size_limit(facts, dimension):
    split = split_by_key_frequency(
        JoinSide(dimension, "key", "inner", small=False), facts, 25_000
    )
    keys = [row.key for row in split.popular.collect()]
    assert set(map(str, range(10))) <= set(keys)
    assert estimate_hash_table_bytes(len(keys), 3, sum(map(len, keys))) <= 25_000
