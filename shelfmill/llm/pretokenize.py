"""Pre-tokenization: split texts into the words within which a byte-level tokenizer applies merges.

A word is an English contraction suffix, a run of letters, numbers or other symbols with at most one
leading space, or a run of whitespace. A whitespace run excludes its last character if text follows.
"""

from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}


class WordSplitter:
    """A vectorised pre-tokenizer that splits chunks of text by character class.

    Which characters count as letters depends on the Unicode version, so each new character is
    classified using the tokenizers library and the result is cached.
    """

    def __init__(self) -> None:
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def word_bounds(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        protected_ranges: Iterable[tuple[int, int]] = (),
    ) -> np.ndarray:
        """Return word boundary offsets in valid UTF-8, treating each protected range as a word."""
        char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
        code_points = np.frombuffer(
            f"{data.tobytes().decode()}\0\0\0".encode("utf-32-le"), "<u4"
        )
        protected_char_ranges = char_offsets.searchsorted(
            np.array(list(protected_ranges), np.int64).reshape(-1, 2)
        )
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[char_offsets.searchsorted(text_offsets)] = is_hard_boundary[
            protected_char_ranges
        ] = True

        classes = self._classify(code_points)
        is_last_whitespace = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_hard_boundary[1:]
        )
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-1] |= is_last_whitespace

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_hard_boundary[matches + i]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, stop in protected_char_ranges:
            is_boundary[start + 1 : stop] = False
        return char_offsets[np.flatnonzero(is_boundary[: len(char_offsets)])]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_unknown = classes == _UNKNOWN
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[is_unknown]).tolist():
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _WHITE)
        classes[is_unknown] = self._classes[code_points[is_unknown]]
        return classes
