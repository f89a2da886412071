"""Distributed spherical k-means for fitting the centroids that cluster vectors into cells."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptmill.operators.hot_keys import repartition_for_compute
from promptmill.operators.retrieval.clustering import (
    fit_kmeans,
    find_nearest_centroid,
    sum_by_cell,
)
from promptmill.operators.retrieval.embedding import Vectors
from promptmill.operators.retrieval.matrices import (
    rowwise_dot,
    sum_matrices,
    to_matrix,
    to_vectors,
    normalize_rows,
    filter_valid_embeddings,
)
from promptmill.sources.storage import checkpoint_and_count

# Centroids are collected and broadcast, so their total element count is capped (16 MB).
MAX_CENTROID_ELEMENTS = 1 << 21

_BASE_SAMPLE_SIZE = 8192
_SAMPLES_PER_CELL = 32
_SAMPLE_PASSES = 8
_CELLS_PER_COARSE_CLUSTER = 64
_MAX_TABLE_PASSES = 200
_SAME_DIRECTION_THRESHOLD = 1 - 1e-10


def fit_centroids(vectors: Vectors, n_cells: int) -> np.ndarray:
    """Fit up to ``n_cells`` unit-length centroids on a sample.

    Clustering has two levels: a few coarse centroids partition the sample, then each coarse cluster
    is fitted by a single task with a proportional share of the centroids.
    """
    if not 0 < n_cells * vectors.dimension <= MAX_CENTROID_ELEMENTS:
        raise ValueError(
            f"n_cells must be between 1 and {MAX_CENTROID_ELEMENTS // vectors.dimension}"
        )
    dimension = vectors.dimension
    # Deduplicate so that a frequently repeated vector does not take up many of the centroids.
    distinct_df = (
        vectors.sample(_BASE_SAMPLE_SIZE + _SAMPLES_PER_CELL * n_cells, "centres")
        .select("embedding")
        .distinct()
    )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    sample, n_sampled = checkpoint_and_count(
        distinct_df.filter(is_valid).withColumn("lot", F.xxhash64("embedding"))
    )
    if not n_sampled:
        return np.eye(1, dimension)
    base_sample = (
        sample.orderBy("lot").limit(_BASE_SAMPLE_SIZE).withColumn("cell", F.lit(0))
    )
    coarse = _fit_subclusters(
        base_sample,
        dimension,
        min(n_sampled, _BASE_SAMPLE_SIZE),
        math.ceil(n_cells / _CELLS_PER_COARSE_CLUSTER),
    )
    clustered_df = repartition_for_compute(
        assign_cells(Vectors(sample, ["lot"], dimension), coarse, coarse), ["cell"]
    )
    return _fit_subclusters(clustered_df, dimension, n_sampled, n_cells)


def refine_centroids(
    vectors: Vectors,
    centroids: np.ndarray,
    n_cells: int,
    max_reassigned_fraction: float = 0.025,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine centroids on the full table until no cell is empty and few vectors would be reassigned.

    Returns the centroids used to assign vectors to cells, and the mean directions of those cells.
    """
    prev_centroids = None
    for _ in range(_MAX_TABLE_PASSES):
        means, sizes, n_reassigned = _compute_cell_stats(
            vectors, centroids, prev_centroids
        )
        if not sizes.any():
            return centroids, centroids
        if (
            prev_centroids is not None
            and n_reassigned <= max_reassigned_fraction * sizes.sum()
        ):
            return prev_centroids, centroids
        non_empty = sizes > 0
        reseeded = _reseed_centroids(vectors, means[non_empty], n_cells)
        prev_centroids = (
            centroids[non_empty] if len(reseeded) == non_empty.sum() else None
        )
        centroids = reseeded
    raise RuntimeError(f"The cells did not settle in {_MAX_TABLE_PASSES} passes")


def assign_cells(
    vectors: Vectors,
    assignment_centroids: np.ndarray,
    centroids: np.ndarray,
    *carry: str,
) -> DataFrame:
    """Assign each valid row a ``cell`` using ``assignment_centroids`` and a ``centre_score`` using ``centroids``."""
    df = vectors.rows(*carry)
    dimension = vectors.dimension
    centroids_bc = df.sparkSession.sparkContext.broadcast(
        (assignment_centroids, centroids)
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_batch = filter_valid_embeddings(batch, dimension)
            unit_vectors = normalize_rows(
                to_matrix(valid_batch["embedding"], dimension)
            )
            cells = find_nearest_centroid(unit_vectors, centroids_bc.value[0])
            scores = rowwise_dot(unit_vectors, centroids_bc.value[1][cells])
            yield valid_batch.append_column("cell", pa.array(cells)).append_column(
                "centre_score", pa.array(scores)
            )

    return df.mapInArrow(
        assign_batches,
        StructType([*df.schema, *StructType.fromDDL("cell int, centre_score double")]),
    )


def _fit_subclusters(
    sample: DataFrame, dimension: int, n_rows: int, n_cells: int
) -> np.ndarray:
    """Run k-means within each ``cell`` of the sample.

    Per-cell centroid counts are rounded up, so only the ``n_cells`` largest clusters are kept.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        unit_vectors = normalize_rows(
            to_matrix(group.sort_by("lot")["embedding"], dimension)
        )
        centroids = fit_kmeans(
            unit_vectors,
            math.ceil(n_cells * len(unit_vectors) / n_rows),
            _SAMPLE_PASSES,
        )
        sizes = np.bincount(
            find_nearest_centroid(unit_vectors, centroids), minlength=len(centroids)
        )
        return pa.table({"centre": to_vectors(centroids), "size": sizes})

    centroids_df = sample.groupBy("cell").applyInArrow(
        fit_group, "centre array<double>, size bigint"
    )
    return to_matrix(
        centroids_df.orderBy(F.desc("size"), "centre")
        .limit(n_cells)
        .toArrow()["centre"],
        dimension,
    )


def _compute_cell_stats(
    vectors: Vectors, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute each cell's mean direction and size, and the number of reassigned vectors, in a single pass."""
    centroids_bc = vectors.frame.sparkSession.sparkContext.broadcast(
        (centroids, prev_centroids)
    )
    dimension = vectors.dimension

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        current, previous = centroids_bc.value
        unit_vectors = normalize_rows(
            to_matrix(filter_valid_embeddings(batch, dimension)["embedding"], dimension)
        )
        cells = find_nearest_centroid(unit_vectors, current)
        reassigned = cells != (
            cells if previous is None else find_nearest_centroid(unit_vectors, previous)
        )
        return sum_by_cell(
            np.column_stack([unit_vectors, np.ones(len(unit_vectors)), reassigned]),
            cells,
            len(current),
        )

    sums = sum_matrices(
        vectors.rows().select("embedding"),
        aggregate_batch,
        (len(centroids), dimension + 2),
    )
    return (
        normalize_rows(sums[:, :dimension]),
        sums[:, dimension],
        sums[:, dimension + 1].sum(),
    )


def _reseed_centroids(
    vectors: Vectors, centroids: np.ndarray, n_cells: int
) -> np.ndarray:
    """Add centroids by furthest-point seeding until there are ``n_cells`` or no distinct directions remain."""
    while len(centroids) < n_cells:
        furthest = (
            assign_cells(vectors, centroids, centroids)
            .orderBy("centre_score", *vectors.keys)
            .first()
        )
        if furthest["centre_score"] > _SAME_DIRECTION_THRESHOLD:
            break
        centroids = np.vstack(
            [centroids, normalize_rows(np.array([furthest["embedding"]]))]
        )
    return centroids
