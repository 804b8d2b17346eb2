import random
import re
from collections import Counter

import pytest

from shelfmill.llm.decontamination import drop_contaminated, find_contamination
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import (
    broadcast_rows,
    make_documents_df,
    prose,
    with_clashing_columns,
)


def make_items_df(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def tokenise(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(doc_id, text, items):
    words = tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenise(item)
        width = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def assert_matches_brute_force(spark, rows, items):
    results = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items)
    ).collect()
    actual = Counter(
        (i, count, tuple(hits), tuple(ids)) for i, count, hits, ids in results
    )
    assert actual == Counter(brute_force(*row, items) for row in rows)
    return results


@pytest.mark.parametrize("limit", [0, 1_000_000])
@pytest.mark.parametrize("lengths", [(10, 11, 14, 30), (1, 3, 4, 5, 7, 9, 12)])
def test_repetitive_texts_match_brute_force(spark, lengths, limit):
    rng = random.Random(1)

    def generate_text(word_count):
        return " ".join(rng.choices(["a", "B", "é"], [9, 9, 1], k=word_count))

    items = [
        (length, "é" if length == 1 else generate_text(length)) for length in lengths
    ]
    with broadcast_rows(spark, limit):
        results = assert_matches_brute_force(
            spark, [(i, generate_text(i)) for i in range(120)], items
        )
    assert sum(bool(row.hit_words) for row in results) > 10


def test_edge_cases(spark):
    item = prose(25, "item")
    nine_gram, ten_gram = (" ".join(item.split()[3 : 3 + count]) for count in (9, 10))
    items = [
        (7, item),
        (7, item),
        (10, ten_gram.upper()),
        (None, "no id"),
        (8, None),
        (9, " ?! "),
        (3, "É x"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, nine_gram),
        (4, ten_gram),
        (4, ten_gram),
        (4, "other"),
        (None, f"x_{ten_gram}!y"),
    ]
    rows += [(5, f"{prose(200_000, 'long')}\n{item}"), (6, "No-id é x")]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_distinguishes_items_with_shared_prefix(spark, limit):
    prefix = prose(9, "stem")
    items = [(item_id, f"{prefix} q{item_id}") for item_id in range(2000)]
    rows = [(doc_id, f"so {prefix} q{doc_id * 100} end") for doc_id in range(40)] + [
        (40, prefix)
    ]
    with broadcast_rows(spark, limit):
        results = assert_matches_brute_force(spark, rows, items)
    assert sorted(len(row.item_ids) for row in results) == [0] * 21 + [1] * 20


def test_handles_text_ending_in_partial_match(spark):
    words = prose(10, "item").split()
    items = [(count, " ".join(words[:count])) for count in (5, 7, 10)]
    assert_matches_brute_force(
        spark, [(count, " ".join(words[:count])) for count in range(11)], items
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some item")])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item = prose(12, "item")
    documents_df = make_documents_df(
        spark, [(1, item), (1, "clean"), (None, item), (None, None), (2, ""), (2, "")]
    )
    clean_df = drop_contaminated(documents_df, make_items_df(spark, [(1, item)]))
    assert clean_df.columns == documents_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == {
        (1, "clean"): 1,
        (None, None): 1,
        (2, ""): 2,
    }
