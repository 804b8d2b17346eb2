"""License detection using phrase matching and an exact set-similarity join against templates.

The join tokens are word bigrams, ordered by corpus frequency. Texts are split into blocks of twice
the longest template's word count, with 50% overlap, so each notice falls entirely within some block
regardless of line wrapping. The template index is sent to every task, so no text is shuffled.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfmill.llm.arrays import (
    apply_in_chunks,
    rebatch_by_size,
    offsets_to_segment_ids,
    find_run_offsets,
)
from shelfmill.llm.set_join import ContainmentIndex
from shelfmill.llm.words import NOT_ALPHANUMERIC, split_words

# Phrases matched as exact word sequences, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening words of common licenses, with their labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "All rights reserved": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

# Templates and phrases are sent to every task, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_FINDINGS_SCHEMA = (
    "n_words long, "
    "phrases array<struct<word: long, label: string>>, "
    "notices array<struct<block_start: long, label: string, containment: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, and matched license ``phrases`` and ``notices``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching is
    case-insensitive for A-Z. ``phrases`` lists the starting ``word`` index and ``label`` of each
    phrase match. ``notices`` lists the ``block_start``, ``label`` and ``containment`` of each block
    that contains at least ``threshold`` of a template's bigrams. Both arrays are sorted.

    Null and empty texts have no words and no findings. Each input row produces one output row,
    regardless of its id or any duplicates. Only the id and text columns are read.
    """
    lexicon = _Lexicon(templates, phrases)
    partial_counts = documents.select(col(text_column).alias("text")).mapInArrow(
        lexicon.count_tokens, "token long, count long"
    )
    frequencies = np.zeros(len(lexicon.tokens), np.int64)
    for token, count in partial_counts.groupBy("token").sum("count").collect():
        frequencies[token] = count

    scanner = _LicenseScanner(lexicon, frequencies, threshold)
    findings = apply_in_chunks(scanner.scan, text_column, _FINDINGS_SCHEMA).alias(
        "findings"
    )
    return documents.select(id_column, findings).select(id_column, "findings.*")


class _Lexicon:
    """Integer encoding of the words and bigrams in templates and phrases. Only these can match."""

    def __init__(
        self, templates: Mapping[str, str], phrases: Mapping[str, str]
    ) -> None:
        texts = [*templates, *phrases]
        if sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates may have {MAX_TEMPLATE_CHARACTERS:,} characters in all"
            )
        words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        encoded_texts = np.split(words.codes.astype(np.int64), words.bounds[1:])[:-1]
        self.template_labels = list(templates.values())
        self.phrases = list(
            zip(encoded_texts[len(templates) :], phrases.values(), strict=True)
        )

        bigrams = [
            np.unique(self._pairs(codes)) for codes in encoded_texts[: len(templates)]
        ]
        if not bigrams or not all(map(len, bigrams + encoded_texts)):
            raise ValueError(
                "there must be a template; each needs two words, and a phrase one"
            )
        self.tokens = np.unique(np.concatenate(bigrams))
        self.template_tokens = [
            np.searchsorted(self.tokens, bigram_set) for bigram_set in bigrams
        ]
        self.stride = max(map(len, encoded_texts[: len(templates)]))

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as word codes and offsets. -1 marks unknown words and ends each text."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        lexicon_codes = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        codes = np.insert(
            lexicon_codes[words.codes].astype(np.int64), words.bounds[1:], -1
        )
        return codes, words.bounds + np.arange(len(words.bounds))

    def find_tokens(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and token id of each occurrence of a template bigram."""
        positions = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        bigrams = self._pairs(codes)[positions]
        tokens = np.searchsorted(self.tokens, bigrams) % len(self.tokens)
        found = self.tokens[tokens] == bigrams
        return positions[found], tokens[found]

    def count_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.tokens), np.int64)
        for chunk in rebatch_by_size(batches, "text"):
            codes, _ = self.read(chunk["text"])
            np.add.at(counts, self.find_tokens(codes)[1], 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen, "count": counts[seen]})

    def _pairs(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1] * len(self.vocabulary) + codes[1:]


class _LicenseScanner:
    def __init__(
        self, lexicon: _Lexicon, frequencies: np.ndarray, threshold: float
    ) -> None:
        self._lexicon = lexicon
        self._ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        template_ranks = [
            sorted(self._ranks[tokens].tolist()) for tokens in lexicon.template_tokens
        ]
        self._index = ContainmentIndex(template_ranks, threshold)
        self._result_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan(self, texts: pa.Array) -> pa.Array:
        codes, offsets = self._lexicon.read(texts)
        findings = [
            (word_count, [], []) for word_count in (np.diff(offsets) - 1).tolist()
        ]
        text_ids = offsets_to_segment_ids(offsets)
        for pos, label in sorted(self._phrases(codes)):
            findings[text_ids[pos]][1].append((pos - offsets[text_ids[pos]], label))
        for pos, label, containment in sorted(self._notices(codes, offsets[text_ids])):
            findings[text_ids[pos]][2].append(
                (pos - offsets[text_ids[pos]], label, containment)
            )
        return pa.array(findings, self._result_type)

    def _phrases(self, codes: np.ndarray) -> Iterator[tuple[int, str]]:
        for phrase, label in self._lexicon.phrases:
            positions = np.flatnonzero(codes == phrase[0])
            for offset, code in enumerate(phrase[1:], 1):
                positions = positions[codes[positions + offset] == code]
            yield from ((pos, label) for pos in positions.tolist())

    def _notices(self, codes: np.ndarray, text_starts: np.ndarray) -> Iterator[tuple]:
        for start, ranks in self._blocks(codes, text_starts):
            for template_id, containment in self._index.matches(ranks):
                yield start, self._lexicon.template_labels[template_id], containment

    def _blocks(
        self, codes: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield the start and sorted token ranks of each block that contains a prefix token."""
        stride = self._lexicon.stride
        positions, tokens = self._lexicon.find_tokens(codes)
        aligned_starts = positions - (positions - text_starts[positions]) % stride
        starts = np.concatenate(
            (
                aligned_starts,
                np.maximum(aligned_starts - stride, text_starts[positions]),
            )
        )
        entries = np.unique(starts * len(self._ranks) + np.tile(self._ranks[tokens], 2))
        starts, ranks = np.divmod(entries, len(self._ranks))
        offsets = find_run_offsets(starts)
        for block in np.unique(
            offsets_to_segment_ids(offsets)[np.isin(ranks, self._index.prefix_tokens)]
        ):
            yield int(starts[offsets[block]]), ranks[
                offsets[block] : offsets[block + 1]
            ].tolist()
