"""Task-local scoring of a bounded set of queries against index vectors.

Scores are computed by matrix multiplication, and only the selected pairs are materialized as rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from promptmill.operators.retrieval.clustering import fit_kmeans, find_nearest_centroid
from promptmill.operators.retrieval.matrices import (
    pair_cosines,
    row_slices,
    to_matrix,
    normalize_rows,
    filter_valid_embeddings,
)
from promptmill.operators.retrieval.nearest import TIE_TOLERANCE, TopKBuffer

# Takes normalized query and index vectors, and yields the row indices of the selected pairs.
PairSelector = Callable[
    [np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

# Batches to multiply: (query rows, normalized queries, index rows, normalized index vectors).
_Steps = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

# A task creates at most one cluster per this many queries, which keeps clustering cheaper than scoring.
_QUERIES_PER_CLUSTER = 48

# Minimum number of index vectors per matrix multiplication. More are used while the scores fit in the CPU cache.
_STEP_ROWS = 256
_STEP_SCORES = 1 << 17

# If a query cannot prune this fraction of the vectors, a full scan is faster than gathering the remaining ones.
_MIN_PRUNED_FRACTION = 0.6

# Full-scan queries are scored in groups. Sparse queries use small groups, so that most dimensions are all zero.
_DENSE_GROUP_SIZE = 512
_SPARSE_GROUP_SIZE = 64

_PAIRS_PER_BATCH = 1 << 15


def score_pairs(
    queries: pa.Table, index: pa.Table, dimension: int, selector: PairSelector
) -> Iterator[pa.RecordBatch]:
    """Yield the selected pairs with their cosine ``score`` and both sides' columns except ``embedding``."""
    queries = filter_valid_embeddings(queries, dimension)
    index = filter_valid_embeddings(index, dimension)
    if not len(queries) or not len(index):
        return
    index = index.sort_by(
        [(name, "ascending") for name in index.column_names if name != "embedding"]
    )
    left = to_matrix(queries["embedding"], dimension)
    right = to_matrix(index["embedding"], dimension)
    for left_rows, right_rows in selector(normalize_rows(left), normalize_rows(right)):
        scores = pair_cosines(left, left_rows, right, right_rows)
        yield from _build_pair_table(
            queries, left_rows, index, right_rows, scores
        ).to_batches(_PAIRS_PER_BATCH)


def best_of_stream(
    queries: pa.Table, batches: Iterable[pa.Table], dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` pairs across ``batches``, with the same schema as ``score_pairs``.

    The batches must be sorted by key in ascending order. Only one is held in memory at a time,
    and hits from earlier batches prune most vectors in later ones.
    """
    queries = filter_valid_embeddings(queries, dimension)
    if not len(queries):
        return
    left = to_matrix(queries["embedding"], dimension)
    search = _PrunedSearch(left, k)
    hits = []
    row_offset = 0
    for batch in batches:
        valid_batch = filter_valid_embeddings(batch, dimension)
        right = to_matrix(valid_batch["embedding"], dimension)
        search.scan(right, row_offset)
        for i, (query_rows, index_rows, pairs) in enumerate(hits):
            in_top_k = search.best.holds(query_rows, index_rows)
            hits[i] = query_rows[in_top_k], index_rows[in_top_k], pairs.filter(in_top_k)
        query_rows, index_rows = search.best.pairs(row_offset)
        scores = pair_cosines(left, query_rows, right, index_rows - row_offset)
        hits.append(
            (
                query_rows,
                index_rows,
                _build_pair_table(
                    queries, query_rows, valid_batch, index_rows - row_offset, scores
                ),
            )
        )
        row_offset += len(valid_batch)
    for _, _, pairs in hits:
        yield from pairs.to_batches(_PAIRS_PER_BATCH)


def best_pairs(k: int) -> PairSelector:
    """Return a selector for each query's top ``k`` index vectors. Ties go to the earlier row."""
    require_positive_k(k)

    def select_pairs(
        queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        search = _PrunedSearch(queries, k)
        search.scan(vectors, 0)
        yield search.best.pairs()

    return select_pairs


def make_threshold_selector(min_score: float) -> PairSelector:
    """Return a selector for all pairs that score at least ``min_score``, within ``TIE_TOLERANCE``."""

    def select_pairs(
        queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in row_slices(len(queries), len(vectors)):
            query_rows, index_rows = np.nonzero(
                queries[batch] @ vectors.T >= min_score - TIE_TOLERANCE
            )
            yield query_rows + batch.start, index_rows

    return select_pairs


def require_positive_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError("k must be at least 1")


class _PrunedSearch:
    """Exact top-k search that skips vectors that provably cannot be hits. Results accumulate in ``best``.

    The queries are clustered. By the triangle inequality, a hit's angle to the centroid is at most the query's
    angle to the centroid plus its angle to its current worst hit. Each cluster therefore scans the index vectors
    by increasing distance from its centroid, and a query stops once this search radius is exceeded. Queries
    whose radius is too large to benefit from pruning share a full scan instead.
    """

    def __init__(self, queries: np.ndarray, k: int):
        self.best, self._k = TopKBuffer(queries, k), k
        self._units = unit_queries = _normalize_float32(queries)
        n_clusters = max(
            1,
            min(
                len(unit_queries) // _QUERIES_PER_CLUSTER,
                math.isqrt(len(unit_queries) // 2),
            ),
        )
        sample = unit_queries[:: max(1, len(unit_queries) // (64 * n_clusters))]
        centroids = fit_kmeans(sample, n_clusters, n_passes=8).astype(np.float32)
        used_clusters, labels = np.unique(
            find_nearest_centroid(unit_queries, centroids), return_inverse=True
        )
        self._centres = centroids[used_clusters]
        self._members = [
            np.flatnonzero(labels == label) for label in range(len(used_clusters))
        ]
        self._error = _float32_error_bound(unit_queries)
        self._angles = np.empty(len(unit_queries))
        for members, centroid in zip(self._members, self._centres):
            self._angles[members] = _cosine_to_angle(
                (unit_queries[members] @ centroid).astype(np.float64) - self._error
            )

    def scan(self, vectors: np.ndarray, row_offset: int) -> None:
        """Update the top-k results with ``vectors``, whose row indices start at ``row_offset``."""
        if not len(vectors):
            return
        unit_vectors = _normalize_float32(vectors)
        full_scan_queries = []
        for batch in row_slices(len(self._centres), len(unit_vectors)):
            for members, centroid_scores in zip(
                self._members[batch], self._centres[batch] @ unit_vectors.T
            ):
                self._seed_floors(members, unit_vectors, centroid_scores)
                sample = np.sort(
                    centroid_scores[:: 1 + len(unit_vectors) // _STEP_ROWS]
                )
                can_prune = (
                    self._least_closeness(members)
                    > sample[int(_MIN_PRUNED_FRACTION * len(sample))]
                )
                full_scan_queries.append(members[~can_prune])
                self._score(
                    self._outwards(members[can_prune], unit_vectors, centroid_scores),
                    vectors,
                    row_offset,
                )
        self._score(
            self._sweep(np.concatenate(full_scan_queries), unit_vectors),
            vectors,
            row_offset,
        )

    def _seed_floors(
        self, members: np.ndarray, unit_vectors: np.ndarray, centroid_scores: np.ndarray
    ) -> None:
        """Initialize missing score lower bounds from the vectors nearest to the queries' centroid."""
        unseeded = members[np.isinf(self.best.floors[members])]
        n_rows = min(len(unit_vectors), _STEP_ROWS + self._k)
        if not len(unseeded) or n_rows < self._k:
            return
        nearest = unit_vectors[np.argpartition(centroid_scores, -n_rows)[-n_rows:]]
        for batch in row_slices(len(unseeded), n_rows, _STEP_SCORES):
            self._raise_floors(
                unseeded[batch], self._units[unseeded[batch]] @ nearest.T
            )

    def _raise_floors(self, query_rows: np.ndarray, scores: np.ndarray) -> None:
        self.best.raise_floors(
            query_rows,
            np.partition(scores, -self._k)[:, -self._k].astype(np.float64)
            - self._error,
        )

    def _outwards(
        self,
        query_rows: np.ndarray,
        unit_vectors: np.ndarray,
        centroid_scores: np.ndarray,
    ) -> _Steps:
        """Yield vector batches by increasing distance from a centroid, each with the queries still in range."""
        rows = np.flatnonzero(
            centroid_scores >= self._least_closeness(query_rows).min(initial=np.inf)
        )
        rows = rows[np.argsort(-centroid_scores[rows])]
        while len(rows) and len(
            query_rows := query_rows[
                self._least_closeness(query_rows) <= centroid_scores[rows[0]]
            ]
        ):
            step_size = max(
                _STEP_ROWS, _STEP_SCORES // max(len(query_rows), unit_vectors.shape[1])
            )
            step_rows = rows[:step_size]
            rows = rows[step_size:]
            vectors = unit_vectors.take(step_rows, 0)
            for batch in row_slices(len(query_rows), len(step_rows), 2 * _STEP_SCORES):
                yield query_rows[batch], self._units.take(
                    query_rows[batch], 0
                ), step_rows, vectors

    def _sweep(self, query_rows: np.ndarray, unit_vectors: np.ndarray) -> _Steps:
        """Yield full-scan batches for each query group. Sparse groups skip their all-zero dimensions."""
        if not len(query_rows):
            return
        is_sparse = (
            np.mean(
                self._units[query_rows[:: 1 + len(query_rows) // _DENSE_GROUP_SIZE]]
                != 0
            )
            < 0.1
        )
        transposed = (
            np.ascontiguousarray(unit_vectors.T) if is_sparse else unit_vectors.T
        )
        rows = np.arange(len(unit_vectors))
        for group in np.array_split(
            query_rows,
            math.ceil(
                len(query_rows)
                / (_SPARSE_GROUP_SIZE if is_sparse else _DENSE_GROUP_SIZE)
            ),
        ):
            active_dims = (
                np.flatnonzero(self._units[group].any(axis=0))
                if is_sparse
                else slice(None)
            )
            queries = self._units[group][:, active_dims]
            for batch in row_slices(len(unit_vectors), len(group), _STEP_SCORES):
                yield group, queries, rows[batch], transposed[active_dims, batch].T

    def _score(self, steps: _Steps, index_vectors: np.ndarray, row_offset: int) -> None:
        """Score in single precision, then rescore the candidate hits in double precision."""
        for query_rows, queries, rows, vectors in steps:
            has_candidates = (
                _highest_scores(queries, vectors) >= self.best.floors[query_rows]
            )
            if not has_candidates.any():
                continue
            active_queries = query_rows[has_candidates]
            scores = queries[has_candidates] @ vectors.T
            is_candidate = self._may_be_hits(active_queries, scores)
            if np.count_nonzero(is_candidate) > self._k * len(active_queries):
                self._raise_floors(active_queries, scores)
                is_candidate = self._may_be_hits(active_queries, scores)
            candidates = np.flatnonzero(is_candidate.any(axis=0))
            if len(candidates):
                self.best.offer(
                    active_queries,
                    index_vectors.take(rows[candidates], 0),
                    row_offset + rows[candidates],
                    is_candidate.take(candidates, 1),
                )

    def _may_be_hits(self, query_rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return scores >= (self.best.floors[query_rows, None] - self._error).astype(
            np.float32
        )

    def _least_closeness(self, query_rows: np.ndarray) -> np.ndarray:
        """Return, for each query, the minimum cosine similarity to its centroid that a new hit must have."""
        return (
            np.cos(
                np.minimum(
                    self._angles[query_rows]
                    + _cosine_to_angle(self.best.floors[query_rows]),
                    np.pi,
                )
            )
            - self._error
        )


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.maximum(cosines, -1))


def _normalize_float32(matrix: np.ndarray) -> np.ndarray:
    """Return the L2-normalized rows as float32."""
    normalized = np.empty(matrix.shape, np.float32)
    for batch in row_slices(*matrix.shape, _STEP_SCORES):
        normalized[batch] = normalize_rows(matrix[batch])
    return normalized


def _float32_error_bound(unit_vectors: np.ndarray) -> float:
    """Return the rounding error bound for a float32 dot product of two unit vectors."""
    return (unit_vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)


def _highest_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a tight upper bound on each query's highest score."""
    # NumPy computes maxima fastest when the longer axis is contiguous.
    scores = (
        vectors @ queries.T if len(queries) > len(vectors) else (queries @ vectors.T).T
    )
    return scores.max(axis=0) + _float32_error_bound(vectors)


def _build_pair_table(
    queries: pa.Table,
    query_rows: np.ndarray,
    index: pa.Table,
    index_rows: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    left = queries.drop_columns("embedding").take(query_rows)
    right = index.drop_columns("embedding").take(index_rows)
    return pa.table(
        [*left.columns, *right.columns, scores],
        [*left.column_names, *right.column_names, "score"],
    )
