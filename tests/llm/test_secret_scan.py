"""All credentials in these tests are fake."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from shelfmill.llm.queries import read_table, secret_spans
from shelfmill.llm.randomness import ENCODINGS, assess_randomness
from shelfmill.llm.secret_scan import SECRET_KINDS, SecretScanner
from tests.llm.samples import make_documents_df, prose

RANDOM_TOKEN = "q7Zp2LxV9mKc4RtB8wNs3HfY6dJg1AeU"
ACCESS_KEY = "AKIA" + "MADEUP23" * 2
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def by_pattern(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def run_secret_scan(spark, texts):
    documents_df = make_documents_df(spark, [(None, text) for text in texts])
    results = documents_df.select(
        "text", SecretScanner.fit(documents_df).spans(col("text"))
    ).collect()
    assert len(results) == len(texts)
    return results


def test_patterns_match_brute_force_on_edge_cases(spark):
    parts = [
        "token",
        "API_key",
        "PassWd",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "😀",
        "abc",
        "0123456789ab",
        "\n",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices([*parts, ACCESS_KEY], k=30)) for _ in range(400)]
    texts += [
        None,
        "",
        "",
        "token=token: abcdefgh",
        ACCESS_KEY[:-1],
        "é secret=hunter22 " * 20_000,
    ]
    for text, spans in run_secret_scan(spark, texts):
        assert [tuple(span) for span in spans if span.kind != "random"] == by_pattern(
            text
        )


@pytest.mark.parametrize("length", [20, 64])
def test_distinguishes_random_tokens_from_words(spark, length):
    rng = random.Random(length)
    alphabets = ["".join(encoding.classes) for encoding in ENCODINGS]
    secrets = {"".join(rng.choices(alphabet, k=length)) for alphabet in alphabets * 40}
    words = [prose(length, seed).replace(" ", "")[:length] for seed in range(300)]
    words += [word.upper() for word in words] + [word.title() for word in words]
    words += [
        "0" * length,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "-" * 40,
    ]
    words += [
        "usr/share/doc/python3/examples",
        "AbstractSingletonProxyFactoryBean",
        "a1" * 11,
    ]
    flagged = {
        text for text, spans in run_secret_scan(spark, [*secrets, *words]) if spans
    }
    assert flagged - secrets == set(filter(by_pattern, words))
    assert len(flagged & secrets) >= 0.96 * len(secrets)


def test_encodings_are_inferred(spark):
    tokens = ["0189", "09af", "09AF", "27AZ", "09az", "09AZ", "onlyletters", "a-Z_0"]
    result_df = make_documents_df(spark, enumerate(tokens)).select(
        "doc_id", assess_randomness(col("text"))
    )
    assert [result.encoding for _, result in sorted(result_df.collect())] == [
        encoding.name for encoding in ENCODINGS
    ]


def test_redaction_with_scanner_fitted_on_empty_table(spark):
    expected = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        f"😀 {RANDOM_TOKEN} é": "😀 [SECRET] é",
        f"token = '{'0f' * 20}' and {ACCESS_KEY}": "[SECRET]' and [SECRET]",
    }
    redacted = SecretScanner.fit(make_documents_df(spark, [])).redact(col("text"))
    assert (
        dict(
            make_documents_df(spark, enumerate(expected))
            .select("text", redacted)
            .collect()
        )
        == expected
    )


def test_query_digests(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    results = secret_spans(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = by_pattern(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
