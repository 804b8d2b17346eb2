"""Compute shingle sets and b-bit MinHash signatures for batches of texts.

The estimator is from Li and König, "b-Bit Minwise Hashing" (2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash

from shelfmill.llm.arrays import (
    to_binary_array,
    to_byte_view,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from shelfmill.llm.words import WHITE_SPACE, split_words

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature binary, bands array<long>"
)
SHINGLE_SET_SCHEMA = "signature binary, shingles binary"

# Use the longest LSH bands that keep the miss rate for pairs at the threshold below this value.
_FALSE_NEGATIVE_RATE = 1e-5
# Skip exact verification if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class BitMinHash:
    """b-bit MinHash for comparing texts by the Jaccard similarity of their word shingle sets.

    Attributes:
        minima: The number of hash functions, a multiple of 64.
        bits: The number of low bits of each MinHash value stored in the signature.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        is_valid = (
            0 < self.threshold <= 1 and 0 < self.bits <= 32 and self.shingle_words > 0
        )
        if not is_valid or self.minima < 64 or self.minima % 64:
            raise ValueError(f"not valid: {self}")

    @property
    def band_length(self) -> int:
        """The number of MinHash values per LSH band: 6 by default, which gives 42 bands."""
        lengths = range(1, self.minima + 1)
        valid_lengths = (
            r
            for r in lengths
            if (1 - self.threshold**r) ** (self.minima // r) < _FALSE_NEGATIVE_RATE
        )
        return max(valid_lengths, default=1)

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. For empty sets, only the size is meaningful."""
        shingle_sets = self._shingle_sets(texts)
        minhashes = self._minima(shingle_sets)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": self._packed(minhashes),
            "bands": self._band_keys(minhashes),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def full_set(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature and 64-bit shingle hashes as ``SHINGLE_SET_SCHEMA``."""
        shingle_sets = self._shingle_sets(texts)
        shingles = pa.array(
            (shingle_set.tobytes() for shingle_set in shingle_sets), pa.binary()
        )
        columns = [self._packed(self._minima(shingle_sets)), shingles]
        return pa.StructArray.from_arrays(columns, ["signature", "shingles"])

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return a list of distinct 64-bit shingle hashes for each text."""
        shingle_sets = [
            shingle_set.view(np.int64) for shingle_set in self._shingle_sets(texts)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for chance collisions."""
        bit_planes = (left ^ right).reshape(len(left), self.bits, self.minima // 64)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)

    def may_be_similar(self, batch: pa.RecordBatch) -> Callable:
        """Build a predicate that prefilters row pairs by their ``signature`` similarity estimate."""
        signatures = (
            to_byte_view(batch["signature"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        standard_error = (
            sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima) / no_collision_prob
        )
        cutoff = self.threshold - _STANDARD_ERRORS * standard_error
        return (
            lambda left, right: self.estimate(signatures[left], signatures[right])
            >= cutoff
        )

    def is_similar(self, batch: pa.RecordBatch) -> Callable:
        """Like ``may_be_similar``, but verify candidates by exact similarity of ``shingles``."""
        may_be_similar = self.may_be_similar(batch)
        data, byte_offsets = to_byte_view(batch["shingles"])
        offsets = byte_offsets // 8
        sizes = np.diff(offsets)
        codes = pa.array(data.view(np.int64)).dictionary_encode().indices.to_numpy()
        sorted_keys = np.sort(offsets_to_segment_ids(offsets) << 32 | codes)
        threshold = self.exact_threshold

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = may_be_similar(left, right)
            left, right = left[matches], right[matches]
            pair_ids = np.repeat(np.arange(len(left)), sizes[left])
            probe_keys = (
                sorted_keys[concat_ranges(offsets[left], sizes[left])]
                + ((right - left) << 32)[pair_ids]
            )
            found = (
                sorted_keys.take(sorted_keys.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            intersection = np.bincount(pair_ids[found], minlength=len(left))
            union = sizes[left] + sizes[right] - intersection
            matches[matches] = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return matches

        return is_match

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per text, zero-padding short texts to one shingle."""
        words = split_words(texts, WHITE_SPACE)
        padding = self.shingle_words - 1
        hashes = words.vocabulary_hashes()[words.codes]
        hashes = np.insert(hashes, words.bounds[1:].repeat(padding), 0)
        shingles = np.zeros(len(hashes) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles += hashes[offset : offset + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> 32
        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(lengths))
        stops = starts + np.maximum(lengths - padding, lengths > 0)
        return [
            _deduplicate_sorted(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        ]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the minimum 64-bit ``x * a + b`` per set and hash function, then rehash it."""
        seeds = mix64(np.arange(1, 2 * self.minima + 1)).reshape(2, -1, 1)
        multipliers, increments = seeds[0] | 1, seeds[1]
        minhashes = np.full((len(shingle_sets), self.minima), np.iinfo(np.uint64).max)
        for running_min, shingle_set in zip(minhashes, shingle_sets, strict=True):
            # Process a few hundred shingles at a time so that the products fit in the CPU cache.
            for start, stop in pairwise(
                [*range(0, len(shingle_set), 384), len(shingle_set)]
            ):
                hashes = shingle_set[start:stop] * multipliers
                hashes += increments
                np.minimum(running_min, hashes.min(axis=1), out=running_min)
        return mix64(minhashes)

    def _packed(self, minhashes: np.ndarray) -> pa.Array:
        """Pack MinHash values into signatures by bit plane, least significant bit first."""
        bit_planes = [
            np.packbits((minhashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        packed = np.hstack(bit_planes)
        offsets = np.arange(len(packed) + 1) * packed.shape[1]
        return to_binary_array(packed.ravel(), offsets).cast(pa.binary())

    def _band_keys(self, minhashes: np.ndarray) -> pa.Array:
        band_length = self.band_length
        truncated = minhashes[:, : self.minima - self.minima % band_length]
        keys = (
            truncated.reshape(len(minhashes), -1, band_length)
            .sum(axis=2)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
