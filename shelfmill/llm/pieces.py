"""Split texts into overlapping segments so that identical byte windows get the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. A segment
covers a run of consecutive windows with the same anchor, and each window of a text belongs to
exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from shelfmill.llm.arrays import concat_ranges

# Cap the windows per segment, because the anchor never changes in a periodic text.
MAX_WINDOWS = 1024
MIN_ANCHOR_BYTES = 8

# Hash windows in stripes that fit in the CPU cache, regardless of text length.
_STRIPE_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TextSegments(NamedTuple):
    """Parallel arrays with one entry per segment.

    Attributes:
        start: Byte offset from the start of the whole data buffer.
        recurs: Whether the anchor substring recurs, so the segment may contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> TextSegments:
    """Segment the texts delimited by ``offsets``. Texts shorter than a window have no segments."""
    run_starts, anchors, recurrences = _find_anchor_runs(data, window, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    split_points = np.sort(np.concatenate((run_starts, offsets, window_ends)))
    n_segments = -(-np.diff(split_points) // MAX_WINDOWS)
    starts = split_points[:-1].repeat(n_segments) + MAX_WINDOWS * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    stops = np.minimum(starts + MAX_WINDOWS, split_points[1:].repeat(n_segments))

    text_ids = offsets.searchsorted(starts, "right") - 1
    in_bounds = starts < window_ends[text_ids]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    segment_anchors = anchors[run_starts.searchsorted(starts, "right") - 1]
    anchor_recurs = recurrences.searchsorted(starts) < recurrences.searchsorted(stops)
    return TextSegments(
        text_ids, starts, stops - starts + window - 1, segment_anchors, anchor_recurs
    )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return run starts, their anchors, and offsets where an anchor is replaced by an equal one."""
    empty = np.zeros(0, np.int64)
    results = [(empty, empty, empty)]
    for offset in range(0, len(data) - window + 1, _STRIPE_SIZE):
        hashes = _hash_substrings(
            data[offset : offset + _STRIPE_SIZE + window], anchor_bytes
        )
        minimizers = _sliding_minimum(hashes, window - anchor_bytes + 1)
        unchanged = minimizers[1:] == minimizers[:-1]
        run_starts = np.flatnonzero(np.append(offset == 0, ~unchanged))
        recurrences = np.flatnonzero(
            unchanged & (hashes[: len(unchanged)] == minimizers[:-1])
        )
        results.append(
            (
                offset + run_starts,
                minimizers[run_starts].view(np.int64),
                offset + recurrences,
            )
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling from 8-byte hashes."""
    hashes = _mix_hashes(np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)))
    hashed_bytes = MIN_ANCHOR_BYTES
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        hashed_bytes += step
    return _mix_hashes(hashes)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(_HASH_MULTIPLIER)
    values ^= values >> 29
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
