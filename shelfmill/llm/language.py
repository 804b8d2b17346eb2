"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. For each bit, a naive Bayes classifier
over hashed byte n-grams separates the +1 languages from the -1 languages. The prediction is the
codeword with the lowest weighted loss, where each bit is weighted by its accuracy on that language.
See Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes"
(2010).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from shelfmill.llm.arrays import (
    apply_in_chunks,
    to_byte_view,
    rebatch_by_size,
    mix64,
    offsets_to_segment_ids,
)
from shelfmill.llm.words import NOT_ALPHABETIC, split_words

UNDETERMINED = "und"
# Bounds the model size, which grows with the number of languages. The model is sent to every task.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << 16
_MAX_NGRAM_BYTES = 4
_SMOOTHING = 0.01
# Naive Bayes counts each letter in ten overlapping n-grams, so its log odds are scaled down.
_EVIDENCE_SCALE = 0.1
_MAX_MARGIN = 20
_PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean"


def build_codewords(num_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class: exhaustive for up to five classes, otherwise Hadamard."""
    class_ids = np.arange(num_classes)[:, None]
    if num_classes <= 5:
        bits = np.arange(1, 1 << max(num_classes - 1, 0)) >> class_ids & 1
    else:
        bits = (
            np.bitwise_count(
                class_ids & np.arange(1, 1 << (num_classes - 1).bit_length())
            )
            & 1
        )
    return 1 - 2 * bits.astype(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier whose predictions depend only on the text column.

    Attributes:
        languages: The learned labels, sorted.
        log_odds: The log odds of +1 for each bit and n-gram bucket.
        bit_weights: The loss weight for each language and bit. Each row sums to 1.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray
    bit_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        weight_sample_size: int = 2_000,
    ) -> "LanguageIdentifier":
        """Train on the n-grams of all rows with a non-null text and label, including duplicates.

        Bit weights are estimated from about ``weight_sample_size`` texts per language, sampled by
        text hash. Only aggregates are collected to the driver.
        """
        label = col(label_column).cast("string")
        text = col(text_column)
        examples = documents.select(label.alias("lang"), text.alias("text")).dropna()
        label_counts = dict(
            examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(f"there may be {MAX_LANGUAGES} languages at most")
        languages = tuple(sorted(label_counts))
        codewords = build_codewords(len(languages))
        if not codewords.size:
            return cls(languages, np.zeros((0, _NUM_BUCKETS), np.float32), codewords)

        language_id = array_position(lit(list(languages)), col("lang")).cast("int") - 1
        examples = examples.select(language_id.alias("language"), "text")
        frequencies = _compute_ngram_frequencies(examples, len(languages))
        positive = (codewords.T == 1).astype(float)
        negative = (codewords.T == -1).astype(float)
        likelihoods = [
            mask @ frequencies / mask.sum(axis=1, keepdims=True)
            for mask in (positive, negative)
        ]
        unweighted = cls(
            languages, np.log(np.divide(*likelihoods)).astype(np.float32), codewords
        )

        sample_fractions = lit(
            [weight_sample_size / label_counts[name] for name in languages]
        )
        uniform_hash = pmod(xxhash64("text"), 1 << 40) / (1 << 40)
        sample = examples.filter(uniform_hash < sample_fractions[col("language")])
        return replace(unweighted, bit_weights=unweighted._measure_bits(sample))

    def predict(self, text: Column, min_confidence: float = 0.8) -> Column:
        """Predict each whole text's ``lang``, with a 0 to 1 ``score`` and an ``ambiguous`` flag.

        The score is the normalised likelihood of the nearest codeword. Texts scoring below
        ``min_confidence`` are ambiguous. Ties resolve to the first language in sort order. The
        result is ``und``, ambiguous, with score 0 if the text is null or has no letters, or if the
        model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
            label_ids = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            if scorable.any():
                label_ids[scorable], scores[scorable] = self.decode(
                    self._margins(texts)[scorable]
                )
            columns = [labels.take(label_ids), scores, scores < min_confidence]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "ambiguous"])

        return apply_in_chunks(predict_batch, text, _PREDICTION_SCHEMA)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode per-bit log odds to language indices and scores by weighted logistic loss."""
        codewords = build_codewords(len(self.languages))
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.bit_weights * (codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half of their bits, so the mean loss is doubled.
        likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return losses.argmin(axis=1), (1 / likelihoods.sum(axis=1)).round(9)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        """Compute each text's per-bit log odds, soft-clipped so that no single bit dominates."""
        words = split_words(texts, NOT_ALPHABETIC)
        word_ids, buckets = _hash_ngrams(words.vocabulary)
        text_ids = offsets_to_segment_ids(words.bounds)
        codes = words.codes.astype(np.int64)
        evidence = np.zeros((len(texts), len(self.log_odds)))
        for bit, log_odds in enumerate(self.log_odds):
            word_log_odds = np.bincount(
                word_ids, log_odds[buckets], len(words.vocabulary)
            )
            evidence[:, bit] = np.bincount(text_ids, word_log_odds[codes], len(texts))
        # Words in a text are also correlated, so normalise by the square root of the word count.
        word_counts = np.maximum(np.diff(words.bounds), 1)
        margins = _EVIDENCE_SCALE * evidence / np.sqrt(word_counts)[:, None]
        return _MAX_MARGIN * np.tanh(margins / _MAX_MARGIN)

    def _measure_bits(self, examples: DataFrame) -> np.ndarray:
        codewords = build_codewords(len(self.languages))

        def count_correct_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            correct = np.zeros(codewords.shape, np.int64)
            for chunk in rebatch_by_size(batches, "text"):
                labels = chunk["language"].to_numpy()
                np.add.at(
                    correct,
                    labels,
                    self._margins(chunk["text"]) * codewords[labels] > 0,
                )
            yield pa.record_batch(
                {"cell": np.arange(correct.size), "count": correct.ravel()}
            )

        correct = 1 + _collect_count_matrix(
            examples.mapInArrow(count_correct_bits, "cell long, count long"),
            codewords.shape,
        )
        return correct / correct.sum(axis=1, keepdims=True)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of every 1- to 4-byte n-gram of the space-padded words."""
    data, offsets = to_byte_view(vocabulary)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" ")).astype(np.int64)
    word_ids = offsets_to_segment_ids(offsets + 2 * np.arange(len(offsets)))
    ngram_word_ids = []
    buckets = []
    ngrams = np.zeros(len(padded) + 1, np.int64)
    for shift in range(_MAX_NGRAM_BYTES):
        ngrams = ngrams[:-1] << 8 | padded[shift:]
        within_word = word_ids[: len(ngrams)] == word_ids[shift:]
        ngram_word_ids.append(word_ids[shift:][within_word])
        buckets.append(mix64(ngrams[within_word]) % _NUM_BUCKETS)
    return np.concatenate(ngram_word_ids), np.concatenate(buckets).astype(np.int64)


def _compute_ngram_frequencies(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Compute the smoothed relative frequency of each n-gram bucket per language."""
    partial_counts = examples.mapInArrow(_count_ngrams, "cell long, count long")
    counts = _collect_count_matrix(partial_counts, (num_languages, _NUM_BUCKETS))
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (1 - _SMOOTHING) * frequencies + _SMOOTHING * (
        frequencies.mean(axis=0) + 1 / _NUM_BUCKETS
    ) / 2


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for chunk in rebatch_by_size(batches, "text"):
        labels = chunk["language"].to_numpy()
        for language in np.unique(labels).tolist():
            words = split_words(
                chunk["text"].filter(labels == language), NOT_ALPHABETIC
            )
            word_ids, buckets = _hash_ngrams(words.vocabulary)
            np.add.at(counts[language], buckets, np.bincount(words.codes)[word_ids])
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {"cell": language * _NUM_BUCKETS + seen, "count": bucket_counts[seen]}
        )


def _collect_count_matrix(
    partial_counts: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the per-task counts by cell and collect them into a dense matrix."""
    cells, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
    matrix = np.zeros(shape)
    matrix.flat[cells.to_numpy()] = sums.to_numpy()
    return matrix
