import random
from collections import Counter
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm.licenses import scan_licenses
from shelfmill.llm.queries import license_labels
from shelfmill.llm.set_join import ContainmentIndex
from tests.llm.samples import make_documents_df, prose

TOKEN_SETS = st.sets(st.integers(0, 11), min_size=1).map(sorted)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKEN_SETS, max_size=6), TOKEN_SETS, st.integers(1, 10))
def test_containment_index_matches_brute_force(templates, tokens, threshold_tenths):
    overlaps = [len(set(tokens) & set(template)) for template in templates]
    assert dict(ContainmentIndex(templates, threshold_tenths / 10).matches(tokens)) == {
        i: overlap / len(templates[i])
        for i, overlap in enumerate(overlaps)
        if 10 * overlap >= threshold_tenths * len(templates[i])
    }


def test_finds_all_blocks_meeting_threshold(spark):
    rng = random.Random(10)
    templates = {"a b c d e f": "long", "f e d": "short", "a c a b": "loop"}
    texts = [" ".join(rng.choices("abcdef", k=length)) for length in range(200)]
    results = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates, {}, threshold=0.6
    ).collect()
    assert {notice.label for row in results for notice in row.notices} == set(
        templates.values()
    )
    for row in results:
        words, expected = texts[row.doc_id].split(), []
        for start in range(0, len(words), 6):
            for template, label in templates.items():
                bigrams = set(pairwise(template.split()))
                containment = len(
                    bigrams & set(pairwise(words[start : start + 13]))
                ) / len(bigrams)
                expected += [(start, label, containment)] * (containment >= 0.6)
        assert row.notices == sorted(expected)


def test_query_handles_edge_cases(spark, tmp_path):
    wrapped_notice = "Permission is hereby granted, free of\ncharge, to any person obtaining a copy of"
    no_match = (0, None, None, "", "", 0)
    expected = {
        None: (0, *no_match),
        "": (0, *no_match),
        "all rights": (2, *no_match),
        "reserved acc by é": (4, *no_match),
        "x CC_BY-NC. All\nRIGHTS reserved": (
            7,
            2,
            1,
            4,
            "cc-by,reserved",
            "cc-by,cc-by-nc,reserved",
            1,
        ),
        f"{wrapped_notice}\nthis software and associated files": (
            19,
            0,
            None,
            None,
            "",
            "mit",
            17 / 19,
        ),
        f"{prose(300_000, 1)} general public license": (
            300_003,
            1,
            300_000,
            300_000,
            "gpl",
            "gpl",
            0,
        ),
    }
    rows = [(None, text) for text in expected] * 2
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = license_labels(spark, str(tmp_path)).collect()
    assert Counter(row[1:] for row in results) == Counter([*expected.values()] * 2)


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
