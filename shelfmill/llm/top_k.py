"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The vector
dimensions are split into slices, and each slice produces one list of partial scores per query.

1. Each task computes full scores for the top entries of its lists. The k-th highest score across
   all tasks is the cutoff, a lower bound on the score of every result row.
2. The cutoffs are broadcast. A row that meets a cutoff must score at least ``cutoff / lists`` in
   some list, so only entries at or above that uniform threshold are candidates.
3. The candidates' remaining partial scores are looked up, and the exact totals are ranked.

All slices of a row are in one task, so the last two phases share a scan and no vector is shuffled.
Queries are processed in blocks of bounded size, and each task emits at most k rows per query.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from shelfmill.llm.arrays import offsets_to_segment_ids, find_run_offsets
from shelfmill.operators.frames import union_all
from shelfmill.sources.scratch import materialised

# A task scores this many queries against this many rows at a time, or fewer if the rows are wide.
_TILE_QUERIES, _TILE_ROWS = 256, 4096
_TILE_COMPONENTS = 1 << 22
# With squared norms below this bound, no inner product can overflow or equal ``_NO_SCORE``.
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = -(1 << 63) + 1
_SCORES_SCHEMA = "query_id long, vec_id long, score long"


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is non-finite or too large."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    lists: int = 2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return up to ``k`` top rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have integer ids and integer array vectors. Ties go to the smaller id, and
    rows with the query's own id are excluded. Shorter vectors are zero-padded. Null ids, null
    vectors, vectors with a null component, and vectors whose norm could overflow a 64-bit score
    are dropped. Duplicate ids count once, with the highest score among their vectors. Other
    columns are ignored, and an empty input produces an empty result.

    Queries are split into blocks of about ``block_bytes``, and ``rows`` is scanned twice per block.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be at least 1")
    rows = _filter_valid_vectors(rows, id_column, vector_column)
    queries = materialised(
        _filter_valid_vectors(queries, id_column, vector_column).distinct()
    )
    count, dim = queries.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    num_blocks = max(1, ceil(8 * count * (dim + 3 * k) / block_bytes))
    block_id = pmod(xxhash64("id", "vector"), num_blocks)
    block_results = [
        _search(
            _as_matrix(queries.filter(block_id == block).toArrow(), dim), rows, k, lists
        )
        for block in range(num_blocks)
    ]
    # Re-rank because vectors with the same query id may fall in different blocks.
    return (
        block_results[0]
        if num_blocks == 1
        else _rank_top_k(union_all(block_results), k)
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors_df.filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _search(queries: _Vectors, rows: DataFrame, k: int, lists: int) -> DataFrame:
    sc = rows.sparkSession.sparkContext
    queries_bc = sc.broadcast(tuple(queries))

    def scan(selector: Callable) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _scan_top_k(batches, _Vectors(*queries_bc.value), selector, k, lists)

        return _rank_top_k(rows.mapInArrow(scan_partition, _SCORES_SCHEMA), k)

    kth_scores_df = scan(partial(_select_top_per_list, k=k)).filter(col("rank") == k)
    kth_scores = dict(kth_scores_df.select("query_id", "score").collect())
    cutoffs = np.array(
        [kth_scores.get(qid, _NO_SCORE) for qid in queries.ids.tolist()], np.int64
    )
    cutoffs_bc = sc.broadcast(cutoffs)
    top_k_df = materialised(
        scan(lambda parts, tile: _select_above_threshold(parts, cutoffs_bc.value[tile]))
    )
    queries_bc.destroy()
    cutoffs_bc.destroy()
    return top_k_df


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ids per query, ranked by each id's highest score."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    grouped = scores_df.repartition("query_id").groupBy("query_id", "vec_id")
    ranked_df = grouped.agg(F.max("score").alias("score")).select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _select_top_per_list(
    parts: np.ndarray, _tile: slice, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each list's top ``k + 1``, allowing for a self-match."""
    limit = min(k + 1, parts.shape[2])
    top_indices = np.argpartition(parts, -limit, axis=2)[:, :, -limit:]
    return np.indices(top_indices.shape)[1].ravel(), top_indices.ravel()


def _select_above_threshold(
    parts: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of entries that meet the uniform threshold and the cutoff."""
    query_idx, row_idx = np.nonzero(
        (parts >= cutoffs[:, None] // len(parts)).any(axis=0)
    )
    meets_cutoff = parts[:, query_idx, row_idx].sum(axis=0) >= cutoffs[query_idx]
    return query_idx[meets_cutoff], row_idx[meets_cutoff]


def _scan_top_k(
    batches: Iterator[pa.RecordBatch],
    queries: _Vectors,
    selector: Callable,
    k: int,
    lists: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` among the candidates ``selector`` picks by partial score."""
    tiles = [
        slice(i, i + _TILE_QUERIES) for i in range(0, len(queries.ids), _TILE_QUERIES)
    ]
    empty = np.zeros((3, 0), np.int64)
    top_k = [empty] * len(tiles)
    dim = queries.matrix.shape[1]
    rows_per_tile = min(_TILE_ROWS, ceil(_TILE_COMPONENTS / max(dim, 1)))
    for batch in batches:
        for start in range(0, len(batch), rows_per_tile):
            rows = _as_matrix(pa.table(batch.slice(start, rows_per_tile)), dim)
            for tile_idx, tile in enumerate(tiles):
                partial_scores = _compute_partial_scores(
                    queries.matrix[tile], rows.matrix, lists
                )
                query_idx, row_idx = selector(partial_scores, tile)
                scores = partial_scores[:, query_idx, row_idx].sum(axis=0)
                candidates = np.stack(
                    (queries.ids[tile][query_idx], rows.ids[row_idx], scores)
                )
                top_k[tile_idx] = _select_distinct_top_k(
                    np.hstack(
                        (top_k[tile_idx], candidates[:, candidates[0] != candidates[1]])
                    ),
                    k,
                )
    return pa.record_batch(
        list(np.hstack([empty, *top_k])), ["query_id", "vec_id", "score"]
    )


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, lists: int
) -> np.ndarray:
    """Return partial scores indexed by (list, query, row), using float64 only when it is exact."""
    score_bound = float(np.abs(queries).sum(axis=1).max()) * float(
        np.abs(rows).max(initial=0)
    )
    dtype = np.float64 if score_bound < 2.0**52 else np.int64
    slices = (slice(offset, None, lists) for offset in range(lists))
    scores = [
        queries[:, dims].astype(dtype) @ rows[:, dims].astype(dtype).T
        for dims in slices
    ]
    return np.stack(scores, dtype=np.int64, casting="unsafe")


def _select_distinct_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top ``k`` distinct ids. Each column of ``scores`` is (query, id, score)."""
    scores = scores[:, np.lexsort((-scores[2], scores[1], scores[0]))]
    scores = scores[
        :, np.union1d(find_run_offsets(scores[0]), find_run_offsets(scores[1]))[:-1]
    ]
    scores = scores[:, np.lexsort((-scores[2], scores[0]))]
    offsets = find_run_offsets(scores[0])
    return scores[
        :, np.arange(scores.shape[1]) - offsets[offsets_to_segment_ids(offsets)] < k
    ]


def _as_matrix(rows: pa.Table, dim: int) -> _Vectors:
    """Zero-pad or truncate vectors to ``dim``. Truncation is safe as queries are zero beyond it."""
    vectors = rows["vector"].combine_chunks()
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    row_idx = offsets_to_segment_ids(offsets)
    col_idx = np.arange(len(row_idx)) - offsets[row_idx]
    in_bounds = col_idx < dim
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return _Vectors(rows["id"].to_numpy(), matrix)
