"""Apply BPE merges to words using a segment tree over the ranks of adjacent pairs.

Each leaf stores the rank of the pair starting at its position, with the position packed into the
low bits. Each internal node stores the minimum of its children, so the root identifies the leftmost
pair with the lowest rank. A merge updates three leaves, so a word of n symbols takes O(n log n).
"""

from array import array
from collections.abc import Sequence

import numpy as np
import pandas as pd

from shelfmill.llm.arrays import sizes_to_offsets, concat_ranges

_NO_MERGE = 1 << 62
_REMOVED_TOKEN = -1
# Words with the same tree depth are vectorised as rows of one array if there are at least this many.
_MIN_VECTORISED_BATCH = 64
_MAX_CELLS = 1 << 19


class MergeTable:
    """BPE merge rules: token id pairs in rank order, and the ids that they merge into."""

    def __init__(
        self, pairs: Sequence[tuple[int, int]], merged_ids: Sequence[int]
    ) -> None:
        self._ranks = {
            left << 32 | right: rank for rank, (left, right) in enumerate(pairs)
        }
        self._rank_index = pd.Index(list(self._ranks), dtype=np.int64)
        self._rank_values = np.array([*self._ranks.values(), _REMOVED_TOKEN])
        self._results = np.array(merged_ids, np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies. Return the new symbols and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for depth in range(1, int(lengths.max(initial=1) - 1).bit_length() + 1):
            words_at_depth = np.flatnonzero((lengths - 1) >> (depth - 1) == 1)
            batch_size = max(_MAX_CELLS >> (depth + 1), 1)
            for batch_start in range(0, len(words_at_depth), batch_size):
                word_ids = words_at_depth[batch_start : batch_start + batch_size]
                self._merge_alike(symbols, offsets[word_ids], lengths[word_ids], depth)
        remaining = symbols != _REMOVED_TOKEN
        return symbols[remaining], sizes_to_offsets(remaining)[offsets]

    def _merge_alike(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
    ) -> None:
        """Apply merges in place to words whose trees have ``depth`` levels below the root."""
        if len(starts) < _MIN_VECTORISED_BATCH:
            for start, stop in zip(starts, starts + lengths, strict=True):
                symbols[start:stop] = self._merge_word(
                    array("q", symbols[start:stop].tobytes())
                )
            return
        positions = concat_ranges(starts, lengths)
        rows = np.full((len(starts), 2 << depth), _REMOVED_TOKEN)
        symbol_mask = np.arange(2 << depth) < lengths[:, None]
        rows[symbol_mask] = symbols[positions]
        self._merge_rows(rows, depth)
        symbols[positions] = rows[symbol_mask]

    def _merge_word(self, symbols: array) -> array:
        length = len(symbols)
        depth = (length - 1).bit_length()
        num_leaves = 1 << depth
        symbols.append(_REMOVED_TOKEN)
        next_pos = array("q", range(1, length + 2))
        prev_pos = array("q", range(-1, length))
        tree = array("q", [_NO_MERGE]) * (2 * num_leaves)

        def update_tree(pos: int) -> None:
            rank = self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            min_key = _NO_MERGE if rank is None else rank << depth | pos
            node = num_leaves + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        for pos in range(length - 1):
            update_tree(pos)
        while tree[1] != _NO_MERGE:
            rank, pos = divmod(tree[1], num_leaves)
            removed = next_pos[pos]
            symbols[pos], symbols[removed] = self._results.item(rank), _REMOVED_TOKEN
            next_pos[pos] = next_pos[removed]
            prev_pos[next_pos[pos]] = pos
            for changed in (removed, pos, max(prev_pos[pos], 0)):
                update_tree(changed)
        return symbols[:length]

    def _merge_rows(self, rows: np.ndarray, depth: int) -> None:
        """Vectorised, in-place version of ``_merge_word``. Each word fills at most half a row.

        Trees have the same width as rows, so a symbol's index is its leaf's minus ``num_leaves``.
        """
        num_leaves = 1 << depth
        trees = np.full(rows.shape, _NO_MERGE)
        trees[:, num_leaves:] = self._leaves(
            rows[:, :num_leaves],
            rows[:, 1 : num_leaves + 1],
            np.arange(num_leaves),
            depth,
        )
        for level in reversed(range(depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        symbols, tree = rows.ravel(), trees.ravel()
        next_pos = np.arange(1, rows.size + 1)
        prev_pos = np.arange(-1, rows.size - 1)
        row_starts = np.arange(0, rows.size, 2 * num_leaves)
        while len(row_starts := row_starts[tree[row_starts + 1] != _NO_MERGE]):
            roots = tree[row_starts + 1]
            cells = row_starts + (roots & num_leaves - 1)
            removed = next_pos[cells]
            symbols[cells], symbols[removed] = (
                self._results[roots >> depth],
                _REMOVED_TOKEN,
            )
            next_pos[cells] = next_pos[removed]
            prev_pos[next_pos[cells]] = cells
            for changed in (removed, cells, np.maximum(prev_pos[cells], row_starts)):
                positions = changed - row_starts
                min_keys = self._leaves(
                    symbols[changed], symbols[next_pos[changed]], positions, depth
                )
                for level in range(depth + 1):
                    nodes = row_starts + (num_leaves + positions >> level)
                    tree[nodes] = min_keys
                    min_keys = np.minimum(min_keys, tree[nodes ^ 1])

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        pairs = left << 32 | right
        ranks = np.full(pairs.shape, _REMOVED_TOKEN)
        is_valid = pairs >= 0
        ranks[is_valid] = self._rank_values[
            self._rank_index.get_indexer(pairs[is_valid])
        ]
        return np.where(ranks == _REMOVED_TOKEN, _NO_MERGE, ranks << depth | positions)
