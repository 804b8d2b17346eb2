import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm.arrays import sizes_to_offsets
from shelfmill.llm.pieces import MAX_WINDOWS, split_into_segments
from shelfmill.llm.queries import read_table, repeated_bytes
from shelfmill.llm.repeats import remove_repeats
from shelfmill.llm.suffix_array import build_suffix_arrays
from tests.llm.samples import broadcast_rows, make_documents_df, prose


def sliding_windows(data, window):
    return [data[start : start + window] for start in range(len(data) - window + 1)]


def brute_force(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, data in rows for ngram in sliding_windows(data, window)
    )
    for doc_id, data in rows:
        keep_mask = bytearray(b"\1" * len(data))
        for start, ngram in enumerate(sliding_windows(data, window)):
            if counts[ngram] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(data), spans, bytes(compress(data, keep_mask))


def assert_matches_brute_force(spark, rows, window, **options):
    results = remove_repeats(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = Counter(
        (i, size, tuple(map(tuple, spans)), bytes(retained))
        for i, size, spans, retained in results
    )
    assert actual == Counter(brute_force(rows, window))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.text("\0ab", max_size=30), max_size=4), max_size=4))
def test_suffix_arrays_match_naive_sort(groups):
    strings = [string for group in groups for string in group]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    sizes = [sum(map(len, group)) for group in groups]
    group_ids = np.arange(len(groups)).repeat(sizes)
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    order = build_suffix_arrays(
        data, sizes_to_offsets(list(map(len, strings))), sizes_to_offsets(sizes)
    )
    assert order.tolist() == sorted(
        range(len(data)), key=lambda i: (group_ids[i], suffixes[i])
    )


def test_each_window_maps_to_one_segment_with_content_defined_anchor():
    shared = prose(9000, "shared").encode()
    texts = [b"", shared, b"short", b"ab" * 3000, b"lead " + shared, b"x" * 40]
    data = b"".join(texts)
    segments = split_into_segments(
        np.frombuffer(data, np.uint8), sizes_to_offsets(list(map(len, texts))), 40, 10
    )
    window_anchors = [
        (window, anchor)
        for start, size, anchor in zip(
            segments.start, segments.size, segments.anchor, strict=True
        )
        for window in sliding_windows(data[start : start + size], 40)
    ]
    assert [window for window, _ in window_anchors] == [
        ngram for text in texts for ngram in sliding_windows(text, 40)
    ]
    assert len(set(window_anchors)) == len(dict(window_anchors))
    assert segments.size.max() == MAX_WINDOWS + 39


def test_query_matches_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert set(repeated_bytes(spark, tiny_dir).collect()) == {
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force(rows, 200)
    }


def test_edge_cases(spark):
    full_window = prose(99, 1)[:200]
    partial_window = prose(99, 2)[:199]
    duplicate = prose(99, 3)
    long_text = prose(60_000, "long")
    texts = [
        None,
        "",
        "short",
        "short",
        f"é{full_window}1",
        f"©{full_window}2",
        f"3{partial_window}4",
        f"5{partial_window}6",
    ]
    texts += ["a" * 200, "b" * 201, "cde" * 4000, long_text + long_text[1000:1300]]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (20, duplicate),
            (20, duplicate),
            (20, "other"),
            (None, full_window * 2),
        ],
        200,
    )


def test_resplitting_skewed_anchors_matches_brute_force(spark):
    rng = random.Random(8)

    def generate_noise():
        return "".join(rng.choices("xy", k=rng.randrange(25)))

    passage = prose(20, "common")[:50]
    rows = [
        (i, generate_noise() + passage[: 30 + i % 21] + generate_noise())
        for i in range(300)
    ]
    with broadcast_rows(spark, 0):
        assert_matches_brute_force(spark, rows, 40, most_pieces=4)


def test_long_text_with_thousands_of_spans(spark):
    rng = random.Random(9)
    footer = prose(20, "footer")[:45]
    assert_matches_brute_force(
        spark, [(1, footer.join(rng.randbytes(20).hex() for _ in range(3000)))], 40
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 200)
