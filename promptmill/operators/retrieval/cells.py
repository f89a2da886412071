"""Inverted file (IVF) index that clusters vectors into cells to prune searches (Jégou et al., 2011)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.operators.hot_keys import top_n_per_key
from promptmill.operators.retrieval.centres import (
    MAX_CENTROID_ELEMENTS,
    fit_centroids,
    assign_cells,
    refine_centroids,
)
from promptmill.operators.retrieval.clustering import cosine_upper_bound
from promptmill.operators.retrieval.embedding import Vectors, require_comparable
from promptmill.operators.retrieval.hits import enrich_hits, rank_hits
from promptmill.operators.retrieval.matrices import (
    valid_vector_mask,
    row_slices,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from promptmill.operators.retrieval.nearest import TIE_TOLERANCE
from promptmill.operators.retrieval.scoring import best_pairs
from promptmill.operators.retrieval.tiles import scan_in_tiles
from promptmill.sources.storage import checkpoint, checkpoint_and_count
from promptmill.sources.stored import StoredTable

# Cells are grouped into ``shelf`` partitions of about this many vectors to avoid small files.
_VECTORS_PER_CELL_GROUP = 500_000

# Returns a mask of the cells to probe, given each query's cosine similarity to every centroid and its score threshold.
_CellSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: vectors with their ``cell`` and ``centre_score``, plus per-cell statistics.

    Attributes:
        centres: The centroids, one unit-length row per cell.
        sizes: The number of vectors in each cell.
        lowest_scores: The cosine similarity between each centroid and the furthest vector in its cell.
        max_k: The maximum supported number of hits per query, if excess duplicates were dropped.
        within: An optional column on which a query and its hits must match.
    """

    vectors: Vectors
    centres: np.ndarray
    sizes: np.ndarray
    lowest_scores: np.ndarray
    n_shelves: int
    max_k: int | None
    within: str | None = None

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        path: str | None = None,
        *,
        n_cells: int | None = None,
        n_shelves: int | None = None,
        max_k: int | None = None,
        settle: bool = False,
        carry: Sequence[str] = (),
        within: str | None = None,
    ) -> Self:
        """Cluster the valid vectors into cells and write them to ``path``, or to a checkpoint if no path is given.

        ``n_cells`` defaults to the square root of the row count. ``settle`` refines the centroids on
        the full table instead of only a sample. ``max_k`` limits how many duplicates of a vector are
        kept: ties are broken by the smallest keys, so a search for up to ``max_k`` hits could never
        return the rest. ``carry`` lists extra columns to store with the vectors. If ``within`` names
        a column, a query only matches rows that have the same non-null value in it.
        """
        group_cols = [within] if within else []
        n_cells = n_cells or max(
            1,
            min(math.isqrt(vectors.n_rows), MAX_CENTROID_ELEMENTS // vectors.dimension),
        )
        n_shelves = n_shelves or max(
            1, min(n_cells, vectors.n_rows // _VECTORS_PER_CELL_GROUP)
        )
        assignment_centroids = centroids = fit_centroids(vectors, n_cells)
        if settle:
            assignment_centroids, centroids = refine_centroids(
                vectors, centroids, n_cells
            )
        deduplicated = (
            _drop_excess_duplicates(vectors, max_k, group_cols, carry)
            if max_k
            else vectors
        )
        assigned_df = assign_cells(
            deduplicated, assignment_centroids, centroids, *group_cols, *carry
        )
        assigned_df = assigned_df.withColumn("shelf", F.col("cell") % n_shelves)
        if path:
            sorted_df = assigned_df.hint("rebalance", "cell").sortWithinPartitions(
                "shelf", "cell"
            )
            assigned_df = StoredTable(
                assigned_df.sparkSession, f"{path}/vectors"
            ).replace(sorted_df, partition_by=["shelf"])
        else:
            assigned_df = checkpoint(assigned_df)
        cell_stats = _summarize_cells(assigned_df, len(centroids))
        index = cls(
            vectors.with_frame(assigned_df),
            centroids,
            *cell_stats,
            n_shelves,
            max_k,
            within,
        )
        if path:
            index._write_centres(path)
        return index

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, keys: Sequence[str], dimension: int
    ) -> Self | None:
        """Load the index that ``build`` wrote to ``path``, or return None if there is no completed build."""
        vectors_table, centroids_table = (
            StoredTable(spark, f"{path}/{name}") for name in ("vectors", "centres")
        )
        cells = (
            centroids_table.read().orderBy("cell").toArrow()
            if centroids_table.exists()
            else []
        )
        if not len(cells):
            return None
        metadata = cells.slice(0, 1).to_pylist()[0]
        if metadata["vectors_version"] != vectors_table.version():
            return None
        return cls(
            Vectors(vectors_table.read(), keys, dimension, metadata["embedder"]),
            to_matrix(cells["centre"], dimension),
            cells["size"].to_numpy(),
            cells["lowest_score"].to_numpy(),
            metadata["n_shelves"],
            metadata["max_k"],
            metadata.get("within"),
        )

    def read_cells(self, cells: Sequence[int]) -> DataFrame:
        """Read the vectors in the given cells, using partition pruning on ``shelf``."""
        partitions = sorted({cell % self.n_shelves for cell in cells})
        return self.vectors.frame.filter(
            F.col("shelf").isin(partitions) & F.col("cell").isin(list(cells))
        )

    def search_nearest_cells(
        self, queries: Vectors, k: int, n_probes: int, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return each query's top ``k`` hits from its ``n_probes`` nearest cells.

        More cells are probed if needed to cover ``k`` vectors.
        """
        sizes = self.sizes

        def select_nearest_cells(
            scores: np.ndarray, _thresholds: np.ndarray
        ) -> np.ndarray:
            n_ranked = min(max(n_probes, k), len(sizes))
            scores = np.where(sizes > 0, scores, -np.inf)
            top_cells = np.argpartition(-scores, n_ranked - 1, axis=1)[:, :n_ranked]
            top_cells = np.take_along_axis(
                top_cells,
                np.argsort(-np.take_along_axis(scores, top_cells, 1), axis=1),
                1,
            )
            is_needed = (np.arange(n_ranked) < n_probes) | (
                sizes[top_cells].cumsum(axis=1) - sizes[top_cells] < k
            )
            probe_mask = np.zeros(scores.shape, bool)
            np.put_along_axis(probe_mask, top_cells, is_needed, 1)
            return probe_mask

        return self._search(
            queries,
            self._rows_of(queries).withColumn("_floor", F.lit(-1.0)),
            select_nearest_cells,
            k,
            carry,
        )

    def search_exactly(self, queries: Vectors, k: int) -> DataFrame:
        """Return each query's exact top ``k`` hits.

        Probing the nearest cell gives a score threshold. By the triangle inequality for angles, a cell
        can be pruned if the angle to its centroid exceeds the threshold angle plus the cell's radius.
        """

        def select_candidate_cells(
            scores: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            return (
                cosine_upper_bound(scores, lowest_scores)
                >= thresholds[:, None] - TIE_TOLERANCE
            )

        lowest_scores = self.lowest_scores
        kth_hits = self.search_nearest_cells(queries, k, n_probes=1).filter(
            F.col("rank") == k
        )
        thresholds = kth_hits.select(*queries.keys, F.col("score").alias("_floor"))
        query_df = (
            self._rows_of(queries)
            .join(thresholds, list(queries.keys), "left")
            .fillna(-1.0, ["_floor"])
        )
        return self._search(queries, query_df, select_candidate_cells, k)

    def _rows_of(self, queries: Vectors) -> DataFrame:
        return (
            queries.rows(self.within).dropna(subset=self.within)
            if self.within
            else queries.rows()
        )

    def _search(
        self,
        queries: Vectors,
        query_df: DataFrame,
        selector: _CellSelector,
        k: int,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        require_comparable(queries, self.vectors)
        if self.max_k and k > self.max_k:
            raise ValueError(
                f"This index was built for at most {self.max_k} hits per query"
            )
        query_cells_df, n_queries = checkpoint_and_count(
            query_df.withColumn("_cells", self._cells_to_probe(selector))
        )
        probes = query_cells_df.withColumn("cell", F.explode("_cells"))
        index_df = self.vectors.frame
        if self.n_shelves > 1:
            index_df = self.read_cells(
                [row.cell for row in probes.select("cell").distinct().collect()]
            )
        join_key = {
            "_meeting": F.struct("cell", self.within) if self.within else F.col("cell")
        }
        probe_queries = replace(
            queries, frame=probes.withColumns(join_key), keys=[*queries.keys, "_floor"]
        )
        candidates = self.vectors.with_frame(index_df.withColumns(join_key))
        pairs = scan_in_tiles(probe_queries, candidates, best_pairs(k), "_meeting")
        qualifying_pairs = pairs.filter(
            F.col("score") >= F.col("_floor") - TIE_TOLERANCE
        )
        hits = rank_hits(qualifying_pairs, queries.keys, self.vectors.keys, k)
        return enrich_hits(hits, n_queries * k, index_df, self.vectors.keys, carry)

    def _cells_to_probe(self, selector: _CellSelector) -> Column:
        centroids_bc = self.vectors.frame.sparkSession.sparkContext.broadcast(
            self.centres
        )
        dimension = self.vectors.dimension

        @F.arrow_udf("array<int>")
        def cells_to_probe(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
            matrix = to_matrix(embeddings, dimension)
            cell_lists = []
            is_valid = valid_vector_mask(matrix)[:, None]
            unit_vectors = normalize_rows(np.where(is_valid, matrix, 0))
            for rows in row_slices(len(unit_vectors), len(centroids_bc.value)):
                mask = (
                    selector(
                        unit_vectors[rows] @ centroids_bc.value.T,
                        thresholds.to_numpy()[rows],
                    )
                    & is_valid[rows]
                )
                offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(
                    np.int32
                )
                cell_lists.append(
                    pa.ListArray.from_arrays(
                        offsets, mask.nonzero()[1].astype(np.int32)
                    )
                )
            return pa.concat_arrays(cell_lists)

        return cells_to_probe("embedding", "_floor")

    def _write_centres(self, path: str) -> None:
        spark = self.vectors.frame.sparkSession
        cells = {
            "cell": np.arange(len(self.centres), dtype=np.int32),
            "centre": to_vectors(self.centres),
            "size": self.sizes,
            "lowest_score": self.lowest_scores,
        }
        metadata = {
            "embedder": F.lit(self.vectors.embedder).cast("string"),
            "n_shelves": F.lit(self.n_shelves),
            "max_k": F.lit(self.max_k).cast("int"),
            "within": F.lit(self.within).cast("string"),
            "vectors_version": F.lit(StoredTable(spark, f"{path}/vectors").version()),
        }
        StoredTable(spark, f"{path}/centres").replace(
            spark.createDataFrame(pa.table(cells)).withColumns(metadata).coalesce(1)
        )


def _drop_excess_duplicates(
    vectors: Vectors, limit: int, group_cols: Sequence[str], carry: Sequence[str]
) -> Vectors:
    """Keep at most ``limit`` copies of each vector per group.

    Duplicates are detected by a 128-bit fingerprint, which sorts much faster than the vectors themselves.
    """
    fingerprint = {
        "_hash1": F.xxhash64("embedding"),
        "_hash2": F.xxhash64(F.lit(1), "embedding"),
    }
    hashed_df = vectors.rows(*group_cols, *carry).withColumns(fingerprint)
    return vectors.with_frame(
        top_n_per_key(
            hashed_df, [*fingerprint, *group_cols], vectors.keys, limit, "_copy"
        )
    )


def _summarize_cells(
    assigned_df: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.zeros(n_cells, np.int64)
    lowest_scores = np.ones(n_cells)
    for cell, size, lowest_score in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.min("centre_score")).collect()
    ):
        sizes[cell], lowest_scores[cell] = size, lowest_score
    return sizes, lowest_scores
