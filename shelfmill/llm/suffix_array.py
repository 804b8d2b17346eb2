"""Batched suffix array construction by Lyndon grouping, for many small collections of strings.

Uses the non-recursive algorithm from Baier, "Linear-time Suffix Sorting" (2016). Suffixes are
initially grouped by first byte. Groups are processed in descending order: each appends its common
prefix to that of its members' previous smaller suffixes, which move up within their own groups.
After this phase, each group contains the suffixes with the same longest Lyndon prefix. Then, in
ascending group order, each group is sorted by the suffixes that follow that prefix.

Groups within a collection must be processed sequentially, so the work is vectorised across
collections instead: each step processes the next group of every collection.
"""

from typing import NamedTuple

import numpy as np

from shelfmill.llm.arrays import offsets_to_segment_ids, concat_ranges, find_run_offsets


class _GroupingStep(NamedTuple):
    """One finalised group per collection. Its members form runs that repeat its Lyndon word."""

    members: np.ndarray
    slots: np.ndarray
    run_lengths: np.ndarray
    after_runs: np.ndarray


def build_suffix_arrays(
    data: np.ndarray, string_offsets: np.ndarray, collection_offsets: np.ndarray
) -> np.ndarray:
    """Return the positions in ``data``, sorted by suffix within each collection.

    Both offset arrays are in bytes, and a collection is a contiguous range of whole strings.
    Suffixes end at string boundaries, and equal suffixes are ordered by position.
    """
    groups = _SuffixGroups(data, string_offsets, collection_offsets)
    steps = []
    starts = collection_offsets[:-1]
    ends = collection_offsets[1:]
    while (is_active := ends > starts).any():
        starts, ends = starts[is_active], ends[is_active]
        group_starts = groups.group_of[groups.order[ends - 1]]
        steps.append(groups.finish(concat_ranges(group_starts, ends - group_starts)))
        ends = group_starts

    # The suffix after a run is smaller than the run's Lyndon word, so fewer repeats sort first.
    # The end of a string has rank 0.
    rank = np.zeros(len(data) + 1, np.int64)
    for members, slots, run_lengths, successors in reversed(steps):
        remaining_repeats = -concat_ranges(1 - run_lengths, run_lengths)
        successor_ranks = rank[successors].repeat(run_lengths)
        keys = (groups.group_of[members] + remaining_repeats) << 32 | successor_ranks
        members = members[keys.argsort(kind="stable")]
        groups.order[slots] = members
        rank[members] = slots + 1
    return groups.order


class _SuffixGroups:
    """Ordered groups of suffixes. Each is a range of ``order``, identified by its first slot.

    Suffixes in unprocessed groups form a doubly linked list within each string. When the highest
    group is processed, the list predecessor of each of its runs is that run's previous smaller
    suffix.
    """

    def __init__(
        self,
        data: np.ndarray,
        string_offsets: np.ndarray,
        collection_offsets: np.ndarray,
    ):
        self._nowhere = count = len(data)
        keys = offsets_to_segment_ids(collection_offsets) << 8 | data
        self.order = keys.argsort()
        self._slot_of = np.empty(count, np.int64)
        self.group_of = np.empty(count, np.int64)
        self._sizes = np.empty(count, np.int64)
        self._place(self.order.copy(), np.arange(count), keys[self.order])

        self._previous = np.arange(-1, count)
        self._next = np.arange(1, count + 2)
        self._previous[string_offsets] = self._next[string_offsets - 1] = self._nowhere

    def finish(self, slots: np.ndarray) -> _GroupingStep:
        """Unlink the groups in ``slots`` and promote their previous smaller suffixes."""
        members = self.order[slots]
        members.sort()
        is_run_boundary = np.ones(len(members) + 1, bool)
        is_run_boundary[1:-1] = self._previous[members[1:]] != members[:-1]
        offsets = is_run_boundary.nonzero()[0]
        run_lengths = offsets[1:] - offsets[:-1]
        preds = self._previous[members[offsets[:-1]]]
        succs = self._next[members[offsets[1:] - 1]]
        self._next[preds], self._previous[succs] = succs, preds
        if (has_predecessor := preds != self._nowhere).any():
            self._promote(preds[has_predecessor], run_lengths[has_predecessor])
        return _GroupingStep(members, slots, run_lengths, succs)

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split the suffixes into new groups at the end of their current ones, by repeat count."""
        keys = self.group_of[suffixes] << 32 | repeats
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        offsets = find_run_offsets(keys >> 32)
        source_groups = keys[offsets[:-1]] >> 32
        moved_counts = offsets[1:] - offsets[:-1]
        self._sizes[source_groups] -= moved_counts
        group_ends = source_groups + self._sizes[source_groups]
        target_slots = concat_ranges(group_ends, moved_counts)

        self.group_of[suffixes] = -1
        displaced = self.order[target_slots]
        free_slots = self._slot_of[suffixes]
        displaced = displaced[self.group_of[displaced] >= 0]
        free_slots = free_slots[free_slots < group_ends.repeat(moved_counts)]
        self.order[free_slots], self._slot_of[displaced] = displaced, free_slots
        self._place(suffixes, target_slots, keys)

    def _place(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        """Assign the suffixes to ``slots``, creating one group per run of equal keys."""
        offsets = find_run_offsets(keys)
        starts = slots[offsets[:-1]]
        sizes = offsets[1:] - offsets[:-1]
        self.order[slots], self._slot_of[suffixes] = suffixes, slots
        self.group_of[suffixes], self._sizes[starts] = starts.repeat(sizes), sizes
