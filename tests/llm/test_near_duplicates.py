import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfmill.llm.arrays import to_byte_view
from shelfmill.llm.minhash import BitMinHash
from shelfmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelfmill.llm.queries import near_duplicates, read_table
from shelfmill.llm.rare_tokens import groups_by_rare_tokens
from tests.llm.samples import broadcast_rows, make_documents_df, prose


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 80 * len(
            shingle_sets[left_id] | shingle_sets[right_id]
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return Counter(
        (i, len(shingle_sets[i]), component[i], component[i] == i) for i, _ in rows
    )


def apply_random_edits(text, edit_count, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), edit_count):
        words[position] = "edit"
    return " ".join(words)


def test_query_matches_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        map(tuple, near_duplicates(spark, tiny_dir).collect())
    ) == brute_force(rows, 4)


def test_groups_exceeding_block_size_match_brute_force(spark):
    original = prose(150, "original")
    variants = [apply_random_edits(original, 3, seed) for seed in range(25)]
    texts = variants + [
        apply_random_edits(variant, 1, seed)
        for seed, variant in enumerate(variants * 2, 100)
    ]
    rows = list(enumerate(texts + [variants[3]] * 150))
    with broadcast_rows(spark, 0):
        results = find_near_duplicates(
            make_documents_df(spark, rows), block_members=6
        ).collect()
    assert Counter(map(tuple, results)) == brute_force(rows, 5)
    assert 5 < sum(row.kept for row in results) <= 25


def test_buckets_skewed_by_boilerplate_are_regrouped_and_match_brute_force(spark):
    footer = prose(110, "footer")
    pages = [f"{prose(10 + seed // 2, seed)} {footer}" for seed in range(90)]
    revised = [
        apply_random_edits(page, 1 + seed % 3, seed)
        for seed, page in enumerate(pages[::3])
    ]
    rows = [*enumerate(reversed([*pages, *revised, footer, None])), (2, revised[-1])]
    patcher = patch(
        "shelfmill.llm.near_duplicates.groups_by_rare_tokens",
        wraps=groups_by_rare_tokens,
    )
    with patcher as regroup_spy:
        results = find_near_duplicates(
            make_documents_df(spark, rows), block_members=4
        ).collect()
    assert regroup_spy.called
    assert Counter(map(tuple, results)) == brute_force(rows, 5)


def rare_token_groups(spark, token_sets, threshold):
    rows = [(set_id, sorted(tokens)) for set_id, tokens in enumerate(token_sets)]
    tokens_df = spark.createDataFrame(rows, "id long, tokens array<long>")
    groups = defaultdict(set)
    for set_id, group in groups_by_rare_tokens(tokens_df, threshold).collect():
        groups[set_id].add(group)
    return groups


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_all_similar_sets_share_a_rare_token_group(spark, threshold):
    rng = random.Random(5)
    token_sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(300)]
    token_sets += [
        set(range(100, 110)),
        set(range(100, 108)),
        set(range(200, 209)),
        set(range(201, 210)),
    ]
    groups = rare_token_groups(spark, token_sets, threshold)
    for (left_id, left), (right_id, right) in combinations(enumerate(token_sets), 2):
        assert (
            len(left & right) < threshold * len(left | right)
            or groups[left_id] & groups[right_id]
        )


def test_sets_sharing_only_boilerplate_are_not_grouped(spark):
    token_sets = [
        {*range(85), *range(100 * page, 100 * page + 15)} for page in range(1, 200)
    ]
    groups = rare_token_groups(
        spark, [*token_sets, token_sets[0] | {-1}, set()], Fraction(4, 5)
    )
    assert set(groups) == {0, len(token_sets)}


def test_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = prose(200_000, "long")
    texts = [
        None,
        "",
        " \t\n",
        "",
        "Two WORDS",
        "two\x0bwords ",
        "two words é",
        "two words É",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        long_text,
        f"{long_text} tail",
    ]
    rows = [*enumerate(texts), (4, "Two WORDS")]
    results = find_near_duplicates(
        make_documents_df(spark, [*rows, (None, "two words")])
    ).collect()
    assert Counter(map(tuple, results)) == brute_force(rows, 5) + Counter(
        [(None, 1, None, True)]
    )
    assert {row.doc_id for row in results if not row.kept} == {5, 9, 12}


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = prose(100, "kept")
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, None),
        (None, text),
        (5, prose(50, 5)),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 4, None, 5]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_random_collisions(bits):
    minhash = BitMinHash(shingle_words=1, minima=2048, bits=bits)
    texts = [
        " ".join(map(str, range(start, start + 300))) for start in (0, 0, 100, 900)
    ]
    packed, _ = to_byte_view(minhash.sketch(pa.array(texts)).field("signature"))
    signatures = packed.view(np.uint64).reshape(len(texts), -1)
    assert signatures.shape[1] * 64 == 2048 * bits
    estimates = minhash.estimate(signatures[[0, 0, 0]], signatures[1:])
    assert estimates == pytest.approx([1, 0.5, 0], abs=0.07)
