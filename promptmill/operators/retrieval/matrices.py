"""Conversion between Arrow vector columns and NumPy matrices, and matrix aggregation across tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector and NaN for null elements.

    Every vector must be non-null and of length ``dimension``.
    """
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), dimension)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def valid_vector_mask(matrix: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that have only finite, non-null elements and are not all zero."""
    return np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)


def filter_valid_embeddings(
    table: pa.Table | pa.RecordBatch, dimension: int
) -> pa.Table | pa.RecordBatch:
    """Keep the rows whose ``embedding`` is a finite, non-zero vector."""
    is_valid = valid_vector_mask(to_matrix(table["embedding"], dimension))
    return table if is_valid.all() else table.filter(is_valid)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of corresponding rows in double precision."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def pair_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of the given row pairs.

    Each pair is scored separately, so its score does not depend on the other rows in the task.
    """
    scores = np.empty(len(left_rows))
    for batch in row_slices(len(left_rows), left.shape[1], 1 << 17):
        a = left.take(left_rows[batch], 0)
        b = right.take(right_rows[batch], 0)
        scores[batch] = rowwise_dot(a, b) / (
            np.sqrt(rowwise_dot(a, a)) * np.sqrt(rowwise_dot(b, b))
        )
    return scores


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are left unchanged."""
    norms = np.sqrt(rowwise_dot(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def row_slices(n_rows: int, width: int, max_elements: int = 1 << 21) -> Iterator[slice]:
    """Split ``n_rows`` rows of ``width`` columns into slices of up to ``max_elements`` elements (at least one row)."""
    step = max(1, max_elements // max(1, width))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def sum_matrices(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape matrices that ``aggregate_batch`` returns for each batch of ``df``.

    Each task sums its own batches and Spark aggregates the partial sums by row, so only the final
    matrix is collected to the driver, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += aggregate_batch(batch)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row_no": nonzero_rows, "numbers": to_vectors(total[nonzero_rows])}
        )

    column_sums = ", ".join(f"sum(numbers[{column}])" for column in range(shape[1]))
    partial_sums = df.mapInArrow(sum_partition, "row_no bigint, numbers array<double>")
    sums = (
        partial_sums.groupBy("row_no")
        .agg(F.expr(f"array({column_sums})").alias("numbers"))
        .toArrow()
    )
    result = np.zeros(shape)
    result[sums["row_no"].to_numpy()] = to_matrix(sums["numbers"], shape[1])
    return result
