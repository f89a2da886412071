"""Rank candidates by exact inner product within each task and merge the partial rankings."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from promptmill.llm.batches import get_run_offsets, rebatch_by_key

PARTIAL_RANKING_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
RANKING_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_VALUES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-12

# Indices of the queries that probe a leaf, and indices of the rows in that leaf.
CandidateBlock = tuple[np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Vectors":
        return cls(batch["id"].to_numpy(), as_matrix(batch["vector"]))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def rerank(
    queries: Vectors,
    rows: Vectors,
    tree_blocks: Iterable[Iterable[CandidateBlock]],
    k: int,
) -> pa.RecordBatch:
    """Return a partial ranking of each query's top ``k`` candidates across all trees, excluding its own id.

    Rounding in a matrix product varies with position, so it is only used to shortlist candidates. Final scores
    are summed in a fixed order, so identical vectors get identical scores in every task.
    """
    lower_bounds = np.full(len(queries.ids), -np.inf)
    candidate_mask = np.zeros((len(queries.ids), len(rows.ids)), bool)
    for blocks in tree_blocks:
        candidate_mask[
            _select_candidate_pairs(queries, rows, blocks, k, lower_bounds)
        ] = True

    query_idx, row_idx = np.divmod(np.flatnonzero(candidate_mask), len(rows.ids))
    chunks = _parts(np.arange(len(query_idx)), rows.values.shape[1])
    scores = np.concatenate(
        [
            (queries.values[query_idx[idx]] * rows.values[row_idx[idx]]).sum(axis=1)
            for idx in chunks
        ]
    )
    top_k = _select_top_k(queries.ids[query_idx], rows.ids[row_idx], scores, k)
    offsets = get_run_offsets(top_k["query_id"].to_numpy())
    lists = (
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), top_k[name])
        for name in ("vec_id", "score")
    )
    return pa.record_batch(
        [top_k["query_id"].take(offsets[:-1]), *lists],
        names=["query_id", "vec_ids", "scores"],
    )


def merge_rankings(partial_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct neighbours, ranked from 1 with ties broken by ascending id."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "query_id"):
            query_ids = np.repeat(
                batch["query_id"].to_numpy(), batch["scores"].value_lengths().to_numpy()
            )
            yield _select_top_k(
                query_ids,
                batch["vec_ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
                k,
            )

    return (
        partial_df.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, RANKING_SCHEMA)
    )


def _select_candidate_pairs(
    queries: Vectors,
    rows: Vectors,
    blocks: Iterable[CandidateBlock],
    k: int,
    lower_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the pairs from one tree that could be in the top ``k``.

    ``lower_bounds`` holds the score a candidate must exceed for each query, and is tightened in place.
    """
    # Track k + 1 scores because one of them may be a self-match.
    top_scores = np.full((len(queries.ids), k + 1), -np.inf)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(queries.values).sum(axis=1)
        * np.abs(rows.values).max()
    )
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for leaf_queries, leaf_rows in blocks:
        for chunk in _parts(leaf_queries, len(leaf_rows) + k):
            scores = queries.values[chunk] @ rows.values[leaf_rows].T
            top_scores[chunk] = np.partition(
                np.hstack([top_scores[chunk], scores]), -k - 1
            )[:, -k - 1 :]
            lower_bounds[chunk] = np.maximum(
                lower_bounds[chunk], top_scores[chunk, 0] - tolerance[chunk]
            )
            query_idx, row_idx = np.divmod(
                np.flatnonzero(scores > lower_bounds[chunk, None]), len(leaf_rows)
            )
            candidates.append(
                (chunk[query_idx], leaf_rows[row_idx], scores[query_idx, row_idx])
            )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    keep_mask = (approx_scores > lower_bounds[query_idx]) & (
        queries.ids[query_idx] != rows.ids[row_idx]
    )
    return query_idx[keep_mask], row_idx[keep_mask]


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = np.delete(
        order,
        np.flatnonzero(
            (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
        ),
    )
    offsets = get_run_offsets(query_ids[order])
    ranks = np.arange(1, len(order) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    order = order[ranks <= k]
    ranks = ranks[ranks <= k].astype(np.int32)
    columns = {
        "query_id": query_ids[order],
        "rank": ranks,
        "vec_id": vec_ids[order],
        "score": scores[order],
    }
    return pa.record_batch(columns)


def _parts(indices: np.ndarray, values_per_index: int) -> list[np.ndarray]:
    return np.array_split(
        indices, 1 + len(indices) * values_per_index // _MAX_VALUES_PER_BATCH
    )
