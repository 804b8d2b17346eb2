"""Word vectors built by random indexing and pooled into one feature vector per text.

See Sahlgren, "An Introduction to Random Indexing" (2005). Each word has a sparse index vector with
+1 and -1 at hashed positions. A word's context vector is the sum of the index vectors of its
neighbours throughout the corpus. Here one +1/-1 pair is derived from the word's spelling and three
from its word shape, so out-of-vocabulary words still resemble words with the same shape.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmill.llm.arrays import (
    to_byte_view,
    rebatch_by_size,
    mix64,
    offsets_to_segment_ids,
)
from shelfmill.llm.words import WHITE_SPACE, TokenizedTexts, split_words

_INDEX_DIMENSIONS = 64
_SIGNS = np.tile([1, -1], 4)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors, one row per word hash bucket."""

    contexts: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        text_column: str,
        buckets: int = 1 << 15,
        dimensions: int = 16,
    ) -> "WordVectors":
        """Sum the context vectors over the corpus. Each task emits at most ``buckets`` rows.

        Index vector positions are taken modulo ``dimensions`` before summing.
        """
        axes = [f"axis_{axis}" for axis in range(dimensions)]
        partial_sums_df = texts.select(col(text_column).alias("text")).mapInArrow(
            partial(_sum_contexts, buckets=buckets, axes=axes),
            ", ".join(f"{name} long" for name in ("bucket", *axes)),
        )
        bucket_ids, *sums = (
            partial_sums_df.groupBy("bucket").sum(*axes).toArrow().columns
        )
        contexts = np.zeros((buckets, dimensions))
        contexts[bucket_ids.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums]
        )
        norms = np.linalg.norm(contexts, axis=1, keepdims=True)
        return cls((contexts / np.maximum(norms, 1)).astype(np.float32))

    @property
    def pooled_size(self) -> int:
        return 3 * (_INDEX_DIMENSIONS + self.contexts.shape[1]) + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool the index and context vectors of each text's words into one feature row.

        Each row has the vectors' mean, standard deviation and mean over distinct words, followed
        by the total variance, the type-token ratio and two length features. A text with no words
        produces a zero vector.
        """
        words = split_words(texts, WHITE_SPACE, keep_case=True)
        hashes = words.vocabulary_hashes()
        contexts = self.contexts[hashes % len(self.contexts)]
        # Sum in hash order so that a text's result does not depend on other texts in the batch.
        hash_order = hashes.argsort()
        vectors = np.hstack((_build_index_vectors(words, hashes), contexts))[hash_order]
        ranks = hash_order.argsort()[words.codes]
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for row, (start, stop) in zip(
            pooled, pairwise(words.bounds.tolist()), strict=True
        ):
            if count := stop - start:
                codes, term_counts = np.unique(ranks[start:stop], return_counts=True)
                term_vectors = vectors[codes]
                weights = (term_counts / count).astype(np.float32)
                mean = weights @ term_vectors
                variance = np.maximum(
                    weights @ np.square(term_vectors) - np.square(mean), 0
                )
                total_variance = variance.sum() / len(_SIGNS)
                stats = (
                    total_variance,
                    len(codes) / count,
                    np.log10(count) / 4,
                    count**-0.5,
                )
                np.concatenate(
                    (mean, np.sqrt(variance), term_vectors.mean(axis=0), stats), out=row
                )
        return pooled


def _build_index_vectors(
    words: TokenizedTexts, hashes: np.ndarray, dimensions: int = _INDEX_DIMENSIONS
) -> np.ndarray:
    """Build each distinct word's index vector, using shape and spelling hash bytes as positions."""
    seeds = mix64(_encode_word_shapes(words.vocabulary)) << 16 | hashes >> 48
    positions = seeds.view(np.uint8).reshape(-1, len(_SIGNS)) % dimensions
    vectors = np.zeros((len(hashes), dimensions), np.float32)
    for position, sign in zip(positions.T, _SIGNS, strict=True):
        vectors[np.arange(len(hashes)), position] += sign
    return vectors


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's shape as an integer, from its byte counts per character class.

    The classes are lowercase or non-ASCII, uppercase, digits, periods and commas, and other
    symbols. Counts are capped at one or two, depending on the class.
    """
    byte_classes = np.full(256, 4)
    byte_classes[list(b".,")] = 3
    byte_classes[ord("0") : ord("9") + 1] = 2
    byte_classes[ord("A") : ord("Z") + 1] = 1
    byte_classes[ord("a") : ord("z") + 1] = byte_classes[0x80:] = 0
    data, offsets = to_byte_view(vocabulary)
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * 5 + byte_classes[data],
        minlength=5 * len(vocabulary),
    )
    return np.minimum(counts.reshape(-1, 5), [1, 2, 1, 2, 2]) @ 3 ** np.arange(5)


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], buckets: int, axes: list[str]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(axes), buckets), np.int64)
    for chunk in rebatch_by_size(batches, "text"):
        words = split_words(chunk["text"], WHITE_SPACE, keep_case=True)
        hashes = words.vocabulary_hashes()
        # Separate texts with a zero-vector sentinel, whose own context goes to a discarded bucket.
        codes = np.insert(words.codes.astype(np.int64), words.bounds, len(hashes))
        vectors = np.pad(
            _build_index_vectors(words, hashes, len(axes)), ((0, 1), (0, 0))
        )
        bucket_ids = np.append((hashes % buckets).astype(np.int64), buckets)[
            codes[1:-1]
        ]
        for axis_sums, signs in zip(sums, np.ascontiguousarray(vectors.T), strict=True):
            signs = signs[codes]
            chunk_sums = np.bincount(bucket_ids, signs[:-2] + signs[2:], buckets + 1)
            axis_sums += chunk_sums[:buckets].astype(np.int64)
    nonzero_buckets = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [nonzero_buckets, *sums[:, nonzero_buckets]], ["bucket", *axes]
    )
