"""Exact top-k search by integer inner product, using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vector dimensions are split into ``m`` slices, so a score is the sum of ``m`` partial scores, and each block of
candidates holds one list of partial scores per query and slice.

1. Collect the top entries of all local lists with their scores. The k-th best is a safe cutoff for the final top k.
2. Broadcast the cutoff. A candidate that reaches it scores at least ``cutoff / m`` in some list, so only those
   entries are needed. Prune candidates whose upper bound is below the cutoff.
3. Resolve the missing partial scores of the remaining candidates and rank them by exact score.

All slices of a vector are in one row, so the last two phases share a scan. Candidates are never shuffled; queries
are broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moonledger.llm.segments import (
    flatten_lists,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from moonledger.llm.texts import named
from moonledger.operators.rows import union_by_name
from moonledger.sources.storage import materialize_state, staging

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class _Vectors(NamedTuple):
    """Ids and their vectors, zero-padded to the same length."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def read(cls, ids: pa.Array, vectors: pa.ListArray) -> _Vectors:
        """Convert Arrow ids and vectors to NumPy arrays."""
        components, offsets = flatten_lists(vectors)
        matrix = np.zeros((len(ids), np.diff(offsets).max(initial=0)), np.int64)
        matrix[offsets_to_segment_ids(offsets), concat_ranges(0, np.diff(offsets))] = (
            components.to_numpy()
        )
        return cls(ids.to_numpy(), matrix)


def quantize(
    embeddings: DataFrame,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x to floor(scale * x) so scores compare exactly.

    Rows with a null id or vector, or whose vector contains a null, NaN or infinity, are dropped.
    """
    vector = named(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(named(id_column).isNotNull() & is_finite).select(
        named(id_column).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    num_slices: int = 2,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the :func:`quantize` output schema; other columns are ignored. A candidate with the query's own id
    is skipped, and ties go to the smaller ``vec_id``. Queries are deduplicated but candidates are not. Shorter vectors
    are zero-padded, and scores are clipped to the int64 range. If either input is empty, so is the result.

    About ``block_components`` query vector components are broadcast at a time (32 MB by default).
    """
    if k < 1 or num_slices < 1:
        raise ValueError(f"k and slices must be positive, got {k} and {num_slices}")
    with staging(queries.sparkSession, "search") as stage:
        queries = stage(queries.select("vec_id", "vector").distinct())
        num_blocks = (
            queries.select(F.sum(F.size("vector") + 1)).first()[0] or 0
        ) // block_components + 1
        block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
        candidates = candidates.select("vec_id", "vector")
        return union_by_name(
            [
                _search_block(queries.filter(block_id == i), candidates, k, num_slices)
                for i in range(num_blocks)
            ]
        )


def _search_block(
    query_block: DataFrame, candidates: DataFrame, k: int, num_slices: int
) -> DataFrame:
    sc = query_block.sparkSession.sparkContext
    query_table = query_block.toArrow()
    queries = sc.broadcast(
        tuple(
            _Vectors.read(*(column.combine_chunks() for column in query_table.columns))
        )
    )

    def scan_candidates(cutoffs: Broadcast | None) -> DataFrame:
        return candidates.mapInArrow(
            lambda batches: _local_top_k(
                batches,
                _Vectors(*queries.value),
                cutoffs and cutoffs.value,
                k,
                num_slices,
            ),
            "query long, query_id long, vec_id long, score long",
        )

    kth_scores = (
        _rank_top_k(scan_candidates(None), k)
        .filter(F.col("rank") == k)
        .select("query", "score")
        .toArrow()
    )
    cutoff_values = np.full(query_table.num_rows, _LOWEST)
    cutoff_values[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()
    cutoffs = sc.broadcast(cutoff_values)
    top_k = materialize_state(
        _rank_top_k(scan_candidates(cutoffs), k).select(
            "query_id", "rank", "vec_id", "score"
        )
    )
    queries.destroy()
    cutoffs.destroy()
    return top_k


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _local_top_k(
    batches: Iterator[pa.RecordBatch],
    queries: _Vectors,
    cutoffs: np.ndarray | None,
    k: int,
    num_slices: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top k per query, from each list's top entries or, given cutoffs, entries that reach them."""
    top_k = {
        start: np.zeros((3, 0), np.int64)
        for start in range(0, len(queries.ids), _TILE_QUERIES)
    }
    tiles = (
        batch.slice(offset, _TILE_CANDIDATES)
        for batch in batches
        for offset in range(0, len(batch), _TILE_CANDIDATES)
    )
    for tile in tiles:
        candidates = _Vectors.read(tile["vec_id"], tile["vector"])
        for start in top_k:
            query_range = slice(start, start + _TILE_QUERIES)
            partial_scores = _partial_scores(
                queries.matrix[query_range], candidates.matrix, num_slices
            )
            not_self = queries.ids[query_range, None] != candidates.ids
            mask = (
                _list_head_mask(partial_scores, k + 1)
                if cutoffs is None
                else _reaches_cutoff_mask(partial_scores, cutoffs[query_range])
            )
            query_idx, candidate_idx = np.nonzero(mask & not_self)
            scores = np.clip(
                partial_scores[:, query_idx, candidate_idx].sum(axis=0),
                _LOWEST,
                _HIGHEST,
            ).astype(np.int64)
            entries = np.stack(
                [start + query_idx, candidates.ids[candidate_idx], scores]
            )
            if cutoffs is not None:
                entries = entries[:, scores >= cutoffs[start + query_idx]]
            top_k[start] = _top_k_entries(np.hstack([top_k[start], entries]), k)
    for query_idx, vec_id, score in top_k.values():
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": queries.ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )


def _partial_scores(
    queries: np.ndarray, candidates: np.ndarray, num_slices: int
) -> np.ndarray:
    """Compute scores by slice, query and candidate, using doubles when exact and Python integers otherwise."""
    num_dims = min(queries.shape[1], candidates.shape[1])
    matrices = [matrix[:, :num_dims] for matrix in (queries, candidates)]
    score_bound = num_dims * np.prod(
        [np.abs(matrix.astype(float)).max(initial=0) for matrix in matrices]
    )
    left, right = (
        np.array_split(
            matrix.astype(float if score_bound < 2**53 else object), num_slices, axis=1
        )
        for matrix in matrices
    )
    scores = np.stack(
        [
            query_slice @ candidate_slice.T
            for query_slice, candidate_slice in zip(left, right)
        ]
    )
    return scores if scores.dtype == object else scores.astype(np.int64)


def _list_head_mask(partial_scores: np.ndarray, top_n: int) -> np.ndarray:
    """Return a mask of the query-candidate pairs that rank in the ``top_n`` of any slice."""
    top_n = min(top_n, partial_scores.shape[2])
    mask = np.zeros(partial_scores.shape[1:], bool)
    for indices in np.argpartition(partial_scores, -top_n, axis=2)[:, :, -top_n:]:
        np.put_along_axis(mask, indices, True, axis=1)
    return mask


def _reaches_cutoff_mask(partial_scores: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Return a mask of pairs that can reach the cutoff, bounding sub-threshold partial scores by ``threshold - 1``."""
    cutoffs = cutoffs[:, None]
    threshold = cutoffs // len(partial_scores) + (cutoffs % len(partial_scores) > 0)
    upper_bounds = np.where(
        partial_scores >= threshold, partial_scores, threshold - 1
    ).sum(axis=0)
    return (upper_bounds >= cutoffs) | (cutoffs == _LOWEST)


def _top_k_entries(entries: np.ndarray, k: int) -> np.ndarray:
    query_idx, vec_id, score = entries
    order = np.lexsort((vec_id, ~score, query_idx))
    return entries.take(
        order[concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k], axis=1
    )
