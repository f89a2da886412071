"""Train an embedder on the corpus using latent semantic analysis (Deerwester et al., 1990).

Co-occurring words get similar vectors, so a search also finds texts that share no words with the
query. The top singular vectors of the document-term matrix are computed by subspace iteration
(Halko et al., 2011) in a few passes, each of which only aggregates one fixed-size matrix.

Feature hashing maps each word to a bucket, so no vocabulary is needed. Rare words, such as product
names, have little weight in the latent components, so each embedding also has a lexical (spelling)
part: a random projection that assigns every word its own fixed vector.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.batches import text_slices
from promptmill.models.calls import CallLimits
from promptmill.models.embedders import Embedder
from promptmill.models.offline import find_word_occurrences
from promptmill.operators.retrieval.matrices import sum_matrices, to_matrix, to_vectors

# Upper bound on n_buckets * dimension, which limits the size of everything collected or broadcast here.
MAX_MODEL_PARAMETERS = 1 << 24

SPELLING_DIMENSION = 256
_OVERSAMPLING_DIMENSIONS = 8
# Norm of the lexical part, relative to that of a text that lies entirely in the latent subspace.
_SPELLING_WEIGHT = 0.7

# Cap the batch size: even a very short text needs several rows of doubles in memory during processing.
_TEXTS_AT_ONCE = 2048


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray, acc: np.ndarray | None = None) -> np.ndarray:
        """Multiply by ``dense``, accumulating into ``acc`` in place if provided."""
        product = np.zeros((self.shape[0], dense.shape[1])) if acc is None else acc
        values = self.values.astype(np.promote_types(dense.dtype, np.float32))
        row_offsets = np.searchsorted(self.rows, range(self.shape[0] + 1))
        for row, (start, end) in enumerate(pairwise(row_offsets.tolist())):
            if start < end:
                product[row] += values[start:end] @ dense.take(
                    self.columns[start:end], 0
                )
        return product

    def transposed(self) -> "_Sparse":
        order = np.argsort(self.columns)
        return _Sparse(
            self.columns[order], self.rows[order], self.values[order], self.shape[::-1]
        )


def learn_word_vectors(
    df: DataFrame,
    text_col: str,
    dimension: int = 128,
    n_buckets: int = 16_384,
    n_passes: int = 3,
) -> DataFrame:
    """Learn an IDF ``weight`` and a ``vector`` for each hash ``bucket``. More buckets mean fewer collisions."""
    if n_buckets * dimension > MAX_MODEL_PARAMETERS:
        raise ValueError(
            f"n_buckets times dimension must be at most {MAX_MODEL_PARAMETERS}"
        )
    df = df.select(F.col(text_col).alias("text")).dropna()

    def compute_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(n_buckets)
        for matrix in _iter_bucket_matrices(batch["text"], np.ones(n_buckets)):
            counts += np.bincount(
                np.unique(matrix.rows * n_buckets + matrix.columns) % n_buckets,
                minlength=n_buckets,
            )
        return counts[:, None]

    idf = np.log(
        (2 + df.count())
        / (1 + sum_matrices(df, compute_doc_frequencies, (n_buckets, 1))[:, 0])
    )
    basis = np.random.default_rng(0).standard_normal(
        (n_buckets, dimension + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(n_passes):
        basis = _compute_orthonormal_basis(_multiply_by_cooccurrence(df, idf, basis))
    vectors = to_vectors(basis[:, :dimension].astype(np.float32))
    table = pa.table({"bucket": np.arange(n_buckets), "weight": idf, "vector": vectors})
    return df.sparkSession.createDataFrame(table)


def word_vector_embedder(word_vectors_df: DataFrame) -> Embedder:
    """Build an embedder from the output of ``learn_word_vectors``. Its name includes a hash of the vectors."""
    if word_vectors_df.agg(F.sum(F.size("vector"))).first()[0] > MAX_MODEL_PARAMETERS:
        raise ValueError(
            f"The word vectors hold more than {MAX_MODEL_PARAMETERS} numbers"
        )
    table = word_vectors_df.toArrow().sort_by("bucket")
    dimension = len(table["vector"][0])
    idf = table["weight"].to_numpy()
    vectors = to_matrix(table["vector"], dimension)

    def embed(texts: Sequence[str]) -> np.ndarray:
        batch = _TfidfBatch(texts, idf)
        return np.hstack(
            [batch.by_bucket.times(vectors), _SPELLING_WEIGHT * batch.spellings()]
        )

    name = f"latent{dimension}-{hashlib.sha256(vectors.tobytes()).hexdigest()[:8]}"
    return Embedder(
        name,
        dimension + SPELLING_DIMENSION,
        lambda: embed,
        _TEXTS_AT_ONCE,
        CallLimits(max_attempts=1),
    )


class _TfidfBatch:
    """TF-IDF matrices for a batch of texts, by word and by bucket, with sublinear TF and L2 normalization."""

    def __init__(self, texts: Sequence[str], idf: np.ndarray):
        words, text_indices, word_indices = find_word_occurrences(texts)
        n_bytes = 4 + SPELLING_DIMENSION // 8
        digests = b"".join(
            [
                hashlib.blake2b(word.encode(), digest_size=n_bytes).digest()
                for word in words
            ]
        )
        self._hashes = np.frombuffer(digests, np.uint8).reshape(len(words), n_bytes)
        flat_indices, counts = np.unique(
            text_indices * len(words) + word_indices, return_counts=True
        )
        rows, columns = np.divmod(flat_indices, max(1, len(words)))
        buckets = self._hashes.view("<u4")[columns, 0].astype(np.int64) % len(idf)
        values = (1 + np.log(counts)) * idf[buckets]
        values /= np.sqrt(np.bincount(rows, values**2, len(texts)))[rows]
        self._by_word = _Sparse(rows, columns, values, (len(texts), len(words)))
        self.by_bucket = _Sparse(rows, buckets, values, (len(texts), len(idf)))

    def spellings(self) -> np.ndarray:
        signs = np.unpackbits(self._hashes[:, 4:], axis=1).view(np.int8) * 2 - 1
        return self._by_word.times(signs) / np.sqrt(SPELLING_DIMENSION)


def _iter_bucket_matrices(texts: pa.Array, idf: np.ndarray) -> Iterator[_Sparse]:
    """Yield the hashed TF-IDF matrix in batches bounded by row count and text size in bytes."""
    for text_slice in text_slices(texts):
        for start in range(0, len(text_slice), _TEXTS_AT_ONCE):
            yield _TfidfBatch(text_slice[start : start + _TEXTS_AT_ONCE], idf).by_bucket


def _multiply_by_cooccurrence(
    df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply ``basis`` by the bucket-by-bucket co-occurrence matrix without materializing that matrix."""
    broadcast_basis = df.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        acc = np.zeros(broadcast_basis.value.shape)
        for matrix in _iter_bucket_matrices(batch["text"], idf):
            matrix.transposed().times(matrix.times(broadcast_basis.value), acc)
        return acc

    return sum_matrices(df, compute_partial_product, basis.shape)


def _compute_orthonormal_basis(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space by descending singular value, zero-padded beyond the rank."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )
    return (matrix @ (eigenvectors / singular_values))[:, ::-1]
