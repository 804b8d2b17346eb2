"""Batch tokenization with dictionary encoding, so expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfmill.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_view

# The bytes that separate words, as inclusive ranges.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
NOT_ALPHABETIC = ((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words, as UTF-8.
        codes: The vocabulary index of each word, concatenated across texts in order.
        bounds: Offsets into ``codes``. Text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: pa.Array, separators: tuple[tuple[int, int], ...], *, keep_case: bool = False
) -> TokenizedTexts:
    """Split texts into non-empty words on the separator bytes.

    ASCII letters are lowercased unless ``keep_case`` is set. A null text has no words.
    """
    data, text_offsets = to_byte_view(texts if keep_case else pc.ascii_lower(texts))
    is_word_byte = np.ones(len(data), bool)
    for low, high in separators:
        is_word_byte &= (data < low) | (data > high)

    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = text_offsets[text_offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    encoded = to_binary_array(word_bytes, word_offsets).dictionary_encode()
    counts = [
        np.count_nonzero(mask)
        for mask in np.split(is_word_start, text_offsets[1:])[:-1]
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
    )
