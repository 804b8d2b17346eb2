"""NumPy views of Arrow data, and chunking helpers that bound per-task memory use."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
# Even empty values use working memory, so this minimum size caps a chunk at a few thousand rows.
_BYTES_PER_ROW = 256


def to_byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    shifts = np.repeat(starts - sizes.cumsum() + sizes, sizes)
    return shifts + np.arange(len(shifts))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` over strings or lists, never splitting a value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (8 if is_list else 1)
    starts = sizes_to_offsets(np.maximum(sizes, _BYTES_PER_ROW))[:-1]
    return (
        slice(*span)
        for span in pairwise(find_run_offsets(starts // chunk_bytes).tolist())
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``chunk_bytes`` bytes of ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column], chunk_bytes):
            yield batch[chunk_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch without splitting runs of equal integer keys. The caller must bound run length."""
    pending = []
    for batch in batches:
        last_run_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply ``function`` to column chunks in an Arrow UDF. It must return one value per row."""

    def chunkwise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_chunk_slices(values):
                yield function(values[chunk_slice])

    return arrow_udf(chunkwise, result_type)(column)
