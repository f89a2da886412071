"""Vector tables and text embedding."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.models.embedders import Embedder, EmbeddingSession
from promptmill.operators.retrieval.matrices import (
    rowwise_dot,
    to_vectors,
    filter_valid_embeddings,
)
from promptmill.sources.storage import checkpoint


@dataclass(frozen=True)
class Vectors:
    """A table with an ``embedding`` column, used as the query or index side of a search.

    Searches read ``frame`` more than once, so store or checkpoint it if it is expensive to compute.

    Attributes:
        keys: The columns that identify a row. Score ties are broken by ascending key.
        dimension: The expected vector length. Wrong-length, malformed and all-zero vectors are ignored.
        embedder: The name of the model that produced the vectors, if known.
    """

    frame: DataFrame
    keys: Sequence[str]
    dimension: int
    embedder: str | None = None

    @cached_property
    def n_rows(self) -> int:
        """The total row count, including rows with invalid vectors."""
        return self.frame.count()

    def rows(self, *extra_cols: str) -> DataFrame:
        """Select the keys, ``extra_cols`` and ``embedding`` of rows whose vector has the expected dimension.

        Element values are validated later, by the task that already has them in a matrix.
        """
        return self.frame.filter(F.size("embedding") == self.dimension).select(
            *self.keys, *extra_cols, "embedding"
        )

    def with_frame(self, df: DataFrame) -> Self:
        return replace(self, frame=df)

    def sample(self, n: int, salt: str) -> DataFrame:
        """Sample about ``n`` of the ``rows`` by key hash. Different salts give independent samples."""
        return self.rows().filter(self._lot(salt) < n)

    def collect_sample(self, n: int, salt: str) -> pa.Table:
        """Collect at most ``n`` sampled rows, then drop those with invalid vectors."""
        sample_df = (
            self.sample(2 * n, salt).orderBy(self._lot(salt), *self.keys).limit(n)
        )
        return filter_valid_embeddings(sample_df.toArrow(), self.dimension)

    def _lot(self, salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), *self.keys), max(1, self.n_rows))


def embed_texts(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Add each text's ``embedding`` and its Euclidean ``norm``.

    Null texts are not sent to the embedder and produce nulls. Texts are deduplicated within each batch.
    """
    task_embedder = embedder.per_task(df.sparkSession)

    @F.arrow_udf("embedding array<float>, norm double")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        session = EmbeddingSession(task_embedder)
        for batch in batches:
            texts = batch.dictionary_encode()
            matrix = session.embed_column(texts.dictionary)
            columns = [
                to_vectors(matrix),
                pa.array(np.sqrt(rowwise_dot(matrix, matrix))),
            ]
            yield pa.StructArray.from_arrays(columns, ["embedding", "norm"]).take(
                texts.indices
            )

    # Mark the UDF nondeterministic, or the optimizer may evaluate it once per reference to its result.
    embedded_df = df.withColumn("_vector", embed.asNondeterministic()(text_col))
    return embedded_df.withColumns(
        {name: F.col("_vector")[name] for name in ("embedding", "norm")}
    ).drop("_vector")


def embed_queries(
    df: DataFrame, keys: Sequence[str], text_col: str, embedder: Embedder
) -> Vectors:
    """Embed each row once and checkpoint the result for reuse across searches."""
    return Vectors(
        checkpoint(embed_texts(df, text_col, embedder)),
        keys,
        embedder.dimension,
        embedder.name,
    )


def require_comparable(queries: Vectors, index: Vectors) -> None:
    """Raise if the queries and index have incompatible embeddings or share a key column name."""
    require_embedder(index, queries.embedder, queries.dimension)
    shared_names = {key.lower() for key in queries.keys} & {
        key.lower() for key in index.keys
    }
    if shared_names:
        raise ValueError(
            f"Queries and index both have the key {sorted(shared_names)}; rename one"
        )


def require_embedder(index: Vectors, embedder: str | None, dimension: int) -> None:
    """Raise if the index has a different dimension or is known to come from a different embedder."""
    if dimension != index.dimension or (
        embedder and index.embedder and embedder != index.embedder
    ):
        raise ValueError(
            f"The index holds vectors of {index.embedder} with length {index.dimension}, "
            f"not of {embedder} with length {dimension}"
        )
