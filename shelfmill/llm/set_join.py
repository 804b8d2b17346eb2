"""An exact containment join of token sets against an index of templates.

Uses the prefix, length and positional filters from Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008), with a minimum overlap determined by each template. Sets are
ascending lists of token ranks, with the rarest token first.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil


class ContainmentIndex:
    """Inverted index for finding templates whose containment in a set is at least ``threshold``."""

    def __init__(self, templates: Sequence[Sequence[int]], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._templates = templates
        self._needed = [
            ceil(Fraction(str(threshold)) * len(tokens)) for tokens in templates
        ]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for index, (tokens, min_overlap) in enumerate(
            zip(templates, self._needed, strict=True)
        ):
            for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
                self._postings.setdefault(token, []).append((index, pos))

    @property
    def prefix_tokens(self) -> list[int]:
        """The indexed prefix tokens. A set must contain at least one to match any template."""
        return list(self._postings)

    def matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Yield each matching template's index and the fraction of it contained in ``tokens``."""
        token_set = set(tokens)
        for index in self._candidates(tokens):
            overlap = len(token_set.intersection(self._templates[index]))
            if overlap >= self._needed[index]:
                yield index, overlap / len(self._templates[index])

    def _candidates(self, tokens: Sequence[int]) -> Iterator[int]:
        """Yield the indices of templates that pass the prefix, length and positional filters."""
        seen = set()
        for query_pos, token in enumerate(tokens):
            for index, pos in self._postings.get(token, ()):
                min_overlap = self._needed[index]
                if len(tokens) < min_overlap or index in seen:
                    continue
                seen.add(index)
                if (
                    min(len(tokens) - query_pos, len(self._templates[index]) - pos)
                    >= min_overlap
                ):
                    yield index
