"""Tests for splitting a DataFrame with a Bloom filter built from lookup keys."""

import pytest

from shelfmill.operators.sieve import split_by_bloom_filter
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    ("most_bytes", "most_passing"), [(10**6, 1500), (2000, 12_000), (-1, 20_000)]
)
def test_bloom_filter_split_preserves_all_rows_without_false_negatives(
    spark, most_bytes, most_passing
):
    df = spark.range(20_000).selectExpr("id", "string(nullif(id % 10000, 0)) AS key")
    candidate_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("id < 500"), ["key"], 500, most_bytes
    )
    assert_same_rows(candidate_df.union(unmatched_df), collect_tuples(df))
    assert unmatched_df.filter("id % 10000 < 500").isEmpty()
    assert candidate_df.count() <= most_passing


def test_empty_bloom_filter_matches_no_rows(spark):
    candidate_df, unmatched_df = split_by_bloom_filter(
        spark.range(10), spark.range(0), ["id"], 0, 10**6
    )
    assert (candidate_df.count(), unmatched_df.count()) == (0, 10)
