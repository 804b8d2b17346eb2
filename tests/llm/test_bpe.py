import os
import random
from hashlib import sha256
from pathlib import Path
from struct import pack

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmill.llm.arrays import sizes_to_offsets
from shelfmill.llm.bpe import BytePairTokenizer
from shelfmill.llm.merge_tree import MergeTable
from shelfmill.llm.queries import TOKENIZER_FILE, bpe_round_trip, read_table
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import make_documents_df, prose

PAIRS = [(0, 0), (1, 0), (2, 2), (3, 1), (0, 1), (2, 3), (4, 0), (1, 1)]


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids():
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def merged_by_scanning(word):
    word = list(word)
    while candidates := [
        (PAIRS.index(p), i) for i, p in enumerate(zip(word, word[1:])) if p in PAIRS
    ]:
        rank, position = min(candidates)
        word[position : position + 2] = [rank + 2]
    return word


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 70), max_size=6), st.sampled_from([1, 70]), st.integers()
)
def test_merges_leftmost_lowest_rank_pair_first(lengths, words_per_length, seed):
    lengths, rng = lengths * words_per_length, random.Random(seed)
    words = [rng.choices((0, 1), k=length) for length in lengths]
    symbols, offsets = MergeTable(PAIRS, range(2, 10)).apply(
        np.array(sum(words, [])), sizes_to_offsets(lengths)
    )
    merged = [part.tolist() for part in np.split(symbols, offsets[1:])[:-1]]
    assert merged == list(map(merged_by_scanning, words))


def test_edge_cases_match_reference_and_round_trip(spark, tokenizer, library_ids):
    parts = [
        *"  \n\t'lesaé1٣!\xa0\u2003\x1c\0😀\u0558",
        "'s",
        "'re",
        "<|endoftext|>",
        "<|",
        "the",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    texts += [None, "", "a" * 100_001, " " * 5000, prose(500_000, "long")]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = make_documents_df(spark, rows).withColumn(
        "ids", tokenizer.encode("text")
    )
    results = encoded_df.select("text", "ids", tokenizer.decode("ids")).collect()
    assert len(results) == len(rows)
    for text, ids, decoded in results:
        assert (ids, decoded) == (library_ids(text), text or "")


def test_scripts_without_spaces_match_reference(spark, tokenizer, library_ids):
    rng = random.Random(4)
    letters = list(map(chr, range(0x3041, 0x3097)))
    sentences = (
        "".join(rng.choices(letters, k=rng.randint(5, 90))) for _ in range(3000)
    )
    text = "。".join(sentences)
    encoded_df = make_documents_df(spark, [(1, text)]).select(tokenizer.encode("text"))
    assert encoded_df.first()[0] == library_ids(text)


def test_decode_handles_empty_and_invalid_token_sequences(
    spark, tokenizer, library_ids
):
    arrays = [None, [], [64, None, -1, 999_999, 65], library_ids("😀")[:1]]
    decoded_df = create_literal_df(spark, zip(arrays), "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "ab", "\ufffd"]


def test_round_trip_matches_packed_encode_then_decode(spark, tokenizer, library_ids):
    documents_df = make_documents_df(
        spark, enumerate([None, "", "é's 😀", prose(300, "packed")])
    )
    packed = tokenizer.encode_packed("text")
    result_df = documents_df.select(
        "text", packed, tokenizer.decode(packed), tokenizer.round_trip("text")
    )
    for text, ids, decoded, round_trip in result_df.collect():
        assert (
            (ids, decoded)
            == round_trip
            == (np.array(library_ids(text), "<u4").tobytes(), text or "")
        )


def test_empty_table(spark, tokenizer):
    assert make_documents_df(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load("word_bpe_49k.json")


def test_query_digests(spark, tiny_dir, library_ids):
    texts = dict(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    expected = set()
    for doc_id, text in texts.items():
        ids = library_ids(text)
        digests = (
            sha256(data).hexdigest()
            for data in (pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(bpe_round_trip(spark, tiny_dir).collect()) == expected
