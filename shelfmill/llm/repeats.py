"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

Identical windows have the same anchor (see ``pieces``), so the corpus suffix array is partitioned
into one small array per anchor. Anchors are counted before any text is shuffled: a segment with a
unique anchor cannot contain a repeat. Identical segments, identified by anchor and 64-bit digest,
are sorted only once. All occurrences of a window are adjacent in its anchor's suffix array.

Segments with a skewed anchor, such as the edges of a very common passage, are split again using
longer anchors, up to the full window. This keeps every array small without dropping any segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    size,
    struct,
    unhex,
    zip_with,
)

from shelfmill.llm.arrays import (
    to_byte_view,
    rebatch_by_size,
    offsets_to_segment_ids,
    find_run_offsets,
    rebatch_by_key,
)
from shelfmill.llm.expressions import let
from shelfmill.llm.lookups import broadcast_if_small, join_groups, row_key
from shelfmill.llm.pieces import MIN_ANCHOR_BYTES, split_into_segments
from shelfmill.llm.suffix_array import build_suffix_arrays
from shelfmill.operators.frames import summarise
from shelfmill.sources.scratch import materialised, materialise_and_clean_up

_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Sorting uses about 100 bytes of memory per input byte.
_SORT_BATCH_SIZE = 1 << 20
_COMPARE_BATCH_SIZE = 1 << 12
# Each recursive split divides the gap between window length and anchor length by this factor.
_NARROWING_FACTOR = 6


def remove_repeats(
    documents: DataFrame,
    window_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_pieces: int = 128,
) -> DataFrame:
    """Return each document's id, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A UTF-8 byte is removed if it falls in a window that also occurs elsewhere in the input,
    including overlapping occurrences in the same text. All occurrences are removed. Spans are
    sorted, maximal half-open ranges from ``start`` to ``end``, and may split a character.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Each input row
    produces one output row regardless of its id, and all windows of a duplicate row count as
    repeats. Only the id and text columns are read. Each suffix array covers at most
    ``most_pieces`` segments.
    """
    if window_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"a window must have {MIN_ANCHOR_BYTES} bytes at least")
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        coalesce(col(text_column), lit("")).cast("binary").alias("data"),
        lit(False).alias("copied"),
    )
    anchor_bytes = max(window_bytes // 4, MIN_ANCHOR_BYTES)
    find_spans = partial(
        _find_repeated_spans, texts, window_bytes, anchor_bytes, most_pieces
    )
    repeats = materialise_and_clean_up(documents.sparkSession, find_spans)
    return texts.join(
        broadcast_if_small(repeats, weight=size("spans")), "key", "left"
    ).select(
        col("key.id").alias(id_column),
        length("data").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        coalesce(_remove_spans(col("data"), col("spans")), "data").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, most_pieces: int
) -> DataFrame:
    """Return the repeated ``spans`` of ``data`` per ``key``; ``copied`` flags a duplicated text."""
    occurrences = _find_candidate_segments(texts, window, anchor_bytes)
    segments = _deduplicate_segments(occurrences, texts)
    is_skewed = (col("crowd") > most_pieces) & lit(anchor_bytes < window)

    # Batch suffix arrays of similar size, since the largest determines a batch's iteration count.
    repeats = (
        segments.filter(~is_skewed)
        .withColumn("anchor", col("key.anchor"))
        .repartition("anchor")
        .sortWithinPartitions("crowd", "anchor")
        .mapInArrow(
            partial(_find_repeats, window=window),
            f"key {_key_type(segments)}, spans {_SPANS_TYPE}",
        )
    )
    if not segments.filter(is_skewed).isEmpty():
        next_anchor_bytes = window - (window - anchor_bytes) // _NARROWING_FACTOR
        repeats = repeats.union(
            _find_repeated_spans(
                segments.filter(is_skewed), window, next_anchor_bytes, most_pieces
            )
        )

    segment_spans = materialised(repeats.select("key.*", "spans"))
    spans = (
        join_groups(occurrences, segment_spans, ["anchor", "digest"], ["key", "offset"])
        .select("key", "offset", inline("spans"))
        .selectExpr(
            "key", "struct(offset + start AS start, offset + end AS end) AS span"
        )
    )
    spans_by_key = summarise(spans, ["key"], spans="collect_set(span)")
    endpoints = spans_by_key.selectExpr(
        "key", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    )
    return endpoints.select(
        "key", _merge_spans(col("starts"), col("ends")).alias("spans")
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Locate segments with a repeated anchor; ``crowd`` is the segment count for that anchor."""
    columns = (
        "offset int, size int, anchor long, digest long, recurs boolean, copied boolean"
    )
    segments = materialised(
        texts.select("key", "data", "copied").mapInArrow(
            partial(_segment_batches, window=window, anchor_bytes=anchor_bytes),
            f"key {_key_type(texts)}, {columns}",
        )
    )
    anchor_stats = summarise(
        segments, ["anchor"], members="count(*)", again="any(recurs OR copied)"
    )
    repeated_anchors = materialised(
        anchor_stats.filter("members > 1 OR again").drop("again")
    )
    candidates = join_groups(
        segments.drop("recurs"), repeated_anchors, ["anchor"], ["key", "offset"]
    )
    return materialised(candidates.withColumnRenamed("members", "crowd"))


def _deduplicate_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per distinct segment, using the bytes of its first occurrence."""
    distinct_segments = summarise(
        occurrences,
        ["anchor", "digest", "crowd"],
        members="count(*)",
        copied="count(*) > 1 OR any(copied)",
        first="min(struct(key, offset, size))",
    )
    segment_key_sql = "struct(anchor, digest, members) AS key"
    segment_sql = f"struct({segment_key_sql}, crowd, copied, first.offset, first.size)"
    segments_by_text = materialised(
        summarise(
            distinct_segments,
            ["first.key AS key"],
            pieces=f"collect_list({segment_sql})",
        )
    )
    source_texts = texts.select("key", "data").join(
        broadcast_if_small(segments_by_text.select("key")), "key", "left_semi"
    )
    return materialised(
        source_texts.dropDuplicates(["key"])
        .join(segments_by_text, "key")
        .select("data", inline("pieces"))
        .selectExpr(
            "key", "crowd", "copied", "substring(data, offset + 1, size) AS data"
        )
    )


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "data"):
        data, offsets = to_byte_view(batch["data"])
        text_ids, starts, sizes, anchors, anchor_recurs = split_into_segments(
            data, offsets, window, anchor_bytes
        )
        contents = map(
            data.data.__getitem__,
            map(slice, starts.tolist(), (starts + sizes).tolist()),
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_ids),
                "offset": (starts - offsets[text_ids]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors,
                "digest": digests.view(np.int64),
                "recurs": anchor_recurs,
                "copied": batch["copied"].take(text_ids),
            }
        )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans of each segment. Input must be grouped by anchor."""
    for batch in rebatch_by_key(
        rebatch_by_size(batches, "data", _SORT_BATCH_SIZE), "anchor"
    ):
        data, offsets = to_byte_view(batch["data"])
        suffixes = build_suffix_arrays(
            data, offsets, offsets[find_run_offsets(batch["anchor"].to_numpy())]
        )
        byte_to_segment = offsets_to_segment_ids(offsets)
        starts = suffixes[suffixes + window <= offsets[byte_to_segment[suffixes] + 1]]

        content_ids = np.cumsum(
            _differs_from_previous(sliding_window_view(data, window), starts)
        )
        weights = (
            1 + batch["copied"].to_numpy(zero_copy_only=False)[byte_to_segment[starts]]
        )
        repeat_starts = np.sort(
            starts[np.bincount(content_ids, weights)[content_ids] > 1]
        )

        run_offsets = find_run_offsets(repeat_starts - np.arange(len(repeat_starts)))
        first_starts = repeat_starts[run_offsets[:-1]]
        last_starts = repeat_starts[run_offsets[1:] - 1]
        segment_ids = byte_to_segment[first_starts]
        endpoints = [
            first_starts - offsets[segment_ids],
            last_starts + window - offsets[segment_ids],
        ]
        list_offsets = find_run_offsets(segment_ids)
        spans = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
        )
        yield pa.record_batch(
            {"key": batch["key"].take(segment_ids[list_offsets[:-1]]), "spans": spans}
        )


def _differs_from_previous(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    differs = np.ones(len(starts), bool)
    for offset in range(1, len(starts), _COMPARE_BATCH_SIZE):
        batch = windows[starts[offset - 1 : offset + _COMPARE_BATCH_SIZE]]
        differs[offset : offset + _COMPARE_BATCH_SIZE] = (batch[1:] != batch[:-1]).any(
            axis=1
        )
    return differs


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans, via hex as only strings can be joined in one pass."""
    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    stops = array_append(spans["start"].cast("array<int>"), length(data))

    def extract_hex_slices(content: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: F.hex(content.substr(start + 1, stop - start)),
        )

    # Every read of a binary column copies all its bytes, so read it once for all spans.
    return unhex(array_join(let(data, extract_hex_slices), ""))
