"""Approximate maximum inner product search, tuned to a target recall against a brute-force baseline."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.frames import collect_training_sample
from promptmill.llm.neighbours.forest import Forest
from promptmill.llm.neighbours.ranking import (
    PARTIAL_RANKING_SCHEMA,
    RANKING_SCHEMA,
    Vectors,
    as_matrix,
    merge_rankings,
    rerank,
)
from promptmill.llm.neighbours.tiles import rank_in_tiles, with_branches
from promptmill.operators.hot_keys import (
    limit_per_key,
    first_per_key,
    repartition_for_compute,
)
from promptmill.sources.storage import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """Settings for ``n_trees`` trees with about ``leaf_rows`` rows per leaf, searched to a target ``recall``.

    Vectors are shuffled once per trunk, which is shared by ``trees_per_trunk`` trees that differ only in their
    last ``own_levels`` levels. Fewer trees per trunk means more shuffled data but fewer leaves to probe.

    Splits are fitted on a sample of about ``sample_values`` vector elements, and the search is tuned on at most
    ``tuning_queries`` queries. Depth is capped at two sample rows per leaf, so larger tables have larger leaves,
    which are still scanned in full. Each side of a tile holds about ``tile_values`` vector elements.
    """

    n_trees: int = 8
    trees_per_trunk: int = 4
    own_levels: int = 5
    leaf_rows: int = 128
    recall: float = 0.96
    sample_values: int = 1 << 22
    tuning_queries: int = 256
    tile_values: int = 1 << 20


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    If fewer than ``k`` rows are eligible, all of them are returned.

    Each row is assigned to one leaf per tree. A query probes leaves from a priority queue shared by all trees,
    and their rows are ranked by exact double-precision inner product. Ties are broken by ascending id, and the
    query's own id is excluded. The recall measured during tuning is logged. Unstructured vectors need many
    probes to reach the target recall.

    Rows are dropped if their integer id is null, or if their vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension in ``vectors_df``. Rows are deduplicated by id,
    keeping the vector that sorts first. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates_df, dimension = _select_candidates(
        _filter_valid_vectors(vectors_df, id_col, vector_col), k
    )
    queries_df = first_per_key(
        _filter_valid_vectors(queries_df, id_col, vector_col), ["id"], ["vector"]
    )
    matches_dimension = F.size("vector") == F.lit(dimension)
    candidates_df = candidates_df.filter(matches_dimension)
    queries_df = checkpoint(queries_df.filter(matches_dimension))
    query_sample = collect_training_sample(queries_df, settings.tuning_queries)
    if not query_sample:
        return vectors_df.sparkSession.createDataFrame([], RANKING_SCHEMA)

    forest = _fit_forest(candidates_df, dimension, settings)
    indexed_df = with_branches(candidates_df, forest, forest.leaves)
    leaf_sizes = np.zeros(forest.thresholds.size, np.int64)
    counts = (
        indexed_df.select(F.explode(F.flatten("branches.leaves")).alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()

    n_probes = _tune_probe_count(
        forest,
        candidates_df,
        Vectors(*map(np.array, zip(*query_sample))),
        k,
        settings.recall,
    )
    routed_df = with_branches(
        repartition_for_compute(queries_df, ["id"]),
        forest,
        lambda vectors: [
            _select_probe_leaves(forest, leaf_sizes, query, n_probes, k + 1)
            for query in vectors
        ],
    )
    tile_rows = max(settings.tile_values // dimension, 1)
    return merge_rankings(
        rank_in_tiles(indexed_df, checkpoint(routed_df), forest, k, tile_rows), k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _select_candidates(valid_df: DataFrame, k: int) -> tuple[DataFrame, int | None]:
    """Return the candidate rows, deduplicated by id, and the most common vector dimension.

    Identical vectors tie, so only the ``k + 1`` copies with the smallest ids can be in any query's top ``k``.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        valid_df, dimension=F.mode(F.size("vector"), True)
    )
    deduplicated_df = limit_per_key(checkpointed_df, ["id"], ["vector"], 1)
    return (
        limit_per_key(deduplicated_df, ["vector"], ["id"], k + 1),
        metrics["dimension"],
    )


def _tree_depth(n_leaves: float) -> int:
    return int(math.log2(max(n_leaves, 1)))


def _fit_forest(df: DataFrame, dimension: int, settings: ForestSettings) -> Forest:
    n_rows = df.count()
    sample_size = max(settings.sample_values // max(dimension, 64), 1)
    # Downsample before the limit so that each task does not send a full-size sample.
    sampled_df = df.filter(
        F.pmod(F.xxhash64("id"), F.lit(n_rows)) < 2 * sample_size + 64
    )
    sample = as_matrix(
        sampled_df.orderBy(F.xxhash64("id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    depth = _tree_depth(min(1.5 * n_rows / settings.leaf_rows, len(sample) / 2))
    return Forest.fit(
        sample, settings.n_trees, depth, settings.trees_per_trunk, settings.own_levels
    )


def _select_probe_leaves(
    forest: Forest,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    n_probes: int,
    min_rows: int,
) -> np.ndarray:
    """Select the nearest ``n_probes`` leaves, add more until one tree supplies ``min_rows``, and drop empty ones."""
    ranked_leaves = forest.leaves_by_promise(query)
    probes = np.fromiter(islice(ranked_leaves, n_probes), np.int64)
    while (
        len(probes) < len(leaf_sizes)
        and np.bincount(probes // forest.leaves_per_tree, leaf_sizes[probes]).max()
        < min_rows
    ):
        probes = np.append(probes, next(ranked_leaves))
    return probes[leaf_sizes[probes] > 0]


def _tune_probe_count(
    forest: Forest, df: DataFrame, queries: Vectors, k: int, target_recall: float
) -> int:
    """Return the minimum number of leaves to probe per query to reach ``target_recall`` on the tuning queries."""

    def rank_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_idx = np.arange(len(queries.ids))
        return (
            rerank(
                queries, Vectors.of(batch), [[(query_idx, np.arange(len(batch)))]], k
            )
            for batch in batches
        )

    exact_df = merge_rankings(
        df.mapInArrow(rank_brute_force, PARTIAL_RANKING_SCHEMA), k
    )
    neighbours = (
        df.join(F.broadcast(exact_df), F.col("id") == F.col("vec_id"))
        .select("query_id", "vector")
        .collect()
    )
    neighbours_by_probe: dict[tuple[int, int], list[int]] = {}
    for neighbour_idx, (query_id, vector) in enumerate(neighbours):
        for leaf in forest.leaves(np.array([vector]))[0].tolist():
            neighbours_by_probe.setdefault((query_id, leaf), []).append(neighbour_idx)

    retrieved = set()
    for n_probes, leaves in enumerate(
        zip(*map(forest.leaves_by_promise, queries.values)), 1
    ):
        retrieved.update(
            *(
                neighbours_by_probe.get(probe, ())
                for probe in zip(queries.ids.tolist(), leaves)
            )
        )
        if len(retrieved) >= target_recall * len(neighbours):
            break
    stats = (n_probes, forest.thresholds.size, len(retrieved), len(neighbours))
    logger.info(
        "Visiting %d of %d leaves finds %d of %d true neighbours of the trial queries",
        *stats
    )
    return n_probes
