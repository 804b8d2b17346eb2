import re
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from shelfmill.llm.arrays import iter_chunk_slices, rebatch_by_key
from shelfmill.llm.expressions import prefix_sums
from shelfmill.llm.lookups import join_groups
from shelfmill.llm.words import NOT_ALPHANUMERIC, split_words
from shelfmill.operators.frames import create_literal_df


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB_ 1.É\n\0", max_size=8), max_size=5))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:], NOT_ALPHANUMERIC)
    decoded = words.vocabulary.take(words.codes).to_pylist()
    for i, text in enumerate(texts):
        expected = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        assert decoded[words.bounds[i] : words.bounds[i + 1]] == expected


def test_chunking_does_not_split_values():
    values = pa.array(["x" * 600, None, "x" * 5000, "", "x" * 600])
    assert list(iter_chunk_slices(values, 1000)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert not list(iter_chunk_slices(values[:0]))


def test_rebatch_by_key_merges_groups_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3], [4], [4])
    ]
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert regrouped == [[1], [2, 2, 2], [3], [4, 4]]


def test_prefix_sums_carry_across_blocks(spark):
    arrays = [[], [7], list(range(256)), list(range(700))]
    df = create_literal_df(spark, zip(arrays), "numbers array<int>")
    totals = [row[0] for row in df.select(prefix_sums(col("numbers"))).collect()]
    assert totals == [list(accumulate(numbers)) for numbers in arrays]


def test_join_groups_matches_all_rows_of_skewed_key(spark):
    members_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    groups_df = (
        members_df.groupBy("key").agg(count("*").alias("members")).filter("key < 2500")
    )
    joined_df = join_groups(members_df, groups_df, ["key"], ["id"], "left")
    assert dict(joined_df.groupBy("members").count().collect()) == {
        2000: 2000,
        1: 500,
        None: 500,
    }
