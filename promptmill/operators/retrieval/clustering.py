"""In-memory spherical k-means over the unit vectors of a single task."""

import numpy as np

from promptmill.operators.retrieval.matrices import row_slices, normalize_rows


def fit_kmeans(unit_vectors: np.ndarray, n_cells: int, n_passes: int) -> np.ndarray:
    """Fit up to ``n_cells`` unit-length centroids, initialized from evenly spaced rows."""
    centroids = unit_vectors[
        np.linspace(0, len(unit_vectors) - 1, min(n_cells, len(unit_vectors))).astype(
            int
        )
    ]
    for _ in range(n_passes):
        means = normalize_rows(
            sum_by_cell(
                unit_vectors,
                find_nearest_centroid(unit_vectors, centroids),
                len(centroids),
            )
        )
        centroids = np.where(means.any(axis=1, keepdims=True), means, centroids)
    return centroids


def find_nearest_centroid(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of each unit vector's nearest centroid.

    Scores are compared with a floating-point tolerance, so identical vectors always get the same cell.
    """
    cells = np.empty(len(unit_vectors), np.int32)
    for rows in row_slices(len(unit_vectors), len(centroids)):
        scores = unit_vectors[rows] @ centroids.T
        cells[rows] = (scores >= scores.max(axis=1, keepdims=True) - 1e-12).argmax(
            axis=1
        )
    return cells


def sum_by_cell(matrix: np.ndarray, cells: np.ndarray, n_cells: int) -> np.ndarray:
    return np.column_stack([np.bincount(cells, column, n_cells) for column in matrix.T])


def cosine_upper_bound(
    centroid_scores: np.ndarray, lowest_scores: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the cosine similarity between a query and any vector in a cell.

    Applies the triangle inequality to the angles from the centroid to the query and to the cell's furthest vector.
    """
    distance, radius = (
        np.arccos(np.clip(scores, -1, 1)) for scores in (centroid_scores, lowest_scores)
    )
    return np.cos(np.maximum(distance - radius, 0))
