"""Serializable embedder configurations and the per-task sessions created from them on executors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from promptmill.functions.batches import text_slices
from promptmill.models.calls import CallLimits, ServiceCaller, map_concurrently

EmbeddingClient = Callable[[Sequence[str]], ArrayLike]


@dataclass(frozen=True)
class Embedder:
    """Configuration for a text embedding model.

    Attributes:
        name: Stored with an index, because vectors from different embedders are not comparable.
        dimension: Length of each embedding vector.
        connect: Client factory, called once per task. The client returns one vector per input text.
        batch_size: Maximum number of texts per request.
        limits: Retry, concurrency and rate limits.
    """

    name: str
    dimension: int
    connect: Callable[[], EmbeddingClient]
    batch_size: int = 64
    limits: CallLimits = CallLimits()

    def per_task(self, spark: SparkSession) -> Self:
        """Return a copy with a single task's share of the rate limit."""
        return replace(self, limits=self.limits.per_task(spark))


class EmbeddingSession:
    """A per-task connection to an embedder."""

    def __init__(self, embedder: Embedder):
        self._embedder = embedder
        self._client = embedder.connect()
        self._caller = ServiceCaller(embedder.limits)

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text.

        Raises on permanent failure, because an incomplete index would silently miss matches.
        """
        batch_size = self._embedder.batch_size
        batches = [
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        ]
        batch_vectors = map_concurrently(
            self._embed_batch, batches, self._embedder.limits.concurrency
        )
        return (
            np.concatenate(batch_vectors)
            if batch_vectors
            else np.empty((0, self._embedder.dimension), np.float32)
        )

    def embed_column(self, texts: pa.Array) -> np.ndarray:
        """Embed an Arrow array in chunks that limit memory use while still filling all concurrent requests."""
        concurrency = self._embedder.limits.concurrency
        vectors = np.empty((len(texts), self._embedder.dimension), np.float32)
        start = 0
        for chunk in text_slices(
            texts, self._embedder.batch_size * concurrency if concurrency > 1 else 1
        ):
            vectors[start : start + len(chunk)] = self.embed(chunk)
            start += len(chunk)
        return vectors

    def _embed_batch(self, texts: Sequence[str]) -> np.ndarray:
        result = self._caller.call(lambda _attempt: self._client(texts))
        if result.error:
            raise RuntimeError(
                f"Embedding failed after {result.attempts} attempts: {result.error}"
            )
        vectors = np.asarray(result.content, dtype=np.float32)
        expected_shape = (len(texts), self._embedder.dimension)
        if vectors.shape != expected_shape:
            raise ValueError(
                f"{self._embedder.name} returned shape {vectors.shape} instead of {expected_shape}"
            )
        return vectors
