"""Co-partition queries with the rows of the leaves they probe, in tiles of bounded size."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import get_run_offsets, rebatch_by_key
from promptmill.llm.neighbours.forest import Forest
from promptmill.llm.neighbours.ranking import (
    PARTIAL_RANKING_SCHEMA,
    Vectors,
    as_matrix,
    rerank,
)
from promptmill.operators.hot_keys import skew_safe_join, repartition_for_compute

# Caps the number of shortlisted pairs, regardless of how many scores tie.
_MAX_PAIRS_PER_BATCH = 1 << 22


def with_branches(
    df: DataFrame, forest: Forest, select_leaves: Callable[[np.ndarray], Sequence]
) -> DataFrame:
    """Add a ``branches`` column with the leaves selected for each ``vector`` (at least one), grouped by branch."""

    @F.arrow_udf("array<struct<branch: long, leaves: array<int>>>")
    def find_branches(vectors: pa.Array) -> pa.Array:
        selected = select_leaves(as_matrix(vectors))
        leaves = np.concatenate(selected)
        row_idx = np.repeat(np.arange(len(selected)), list(map(len, selected)))
        keys = row_idx * forest.thresholds.size + forest.branches(leaves)
        order = np.argsort(keys, kind="stable")
        offsets = get_run_offsets(keys[order])
        group_row_idx, branches = np.divmod(
            keys[order[offsets[:-1]]], forest.thresholds.size
        )
        leaf_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(leaves[order], pa.int32())
        )
        groups = pa.StructArray.from_arrays(
            [branches, leaf_lists], ["branch", "leaves"]
        )
        return pa.ListArray.from_arrays(
            pa.array(get_run_offsets(group_row_idx), pa.int32()), groups
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in the filter it inserts before an explode.
    return df.withColumn("branches", find_branches.asNondeterministic()("vector"))


def rank_in_tiles(
    rows_df: DataFrame, queries_df: DataFrame, forest: Forest, k: int, tile_rows: int
) -> DataFrame:
    """Compute partial rankings of the rows that share a leaf with each query.

    Both inputs have the columns ``(id, vector, branches)``. A vector is replicated once per branch in which it
    has leaves. A branch's rows and queries are each hashed into blocks of about ``tile_rows``. A tile pairs one
    row block with one query block, which spreads a skewed branch across tasks.
    """
    is_row = F.col("is_row")
    leaves_per_tree = forest.leaves_per_tree
    combined_df = rows_df.withColumn("is_row", F.lit(True)).unionByName(
        queries_df.withColumn("is_row", F.lit(False))
    )
    combined_df = combined_df.select("id", "vector", "is_row", F.inline("branches"))

    blocks_df = combined_df.groupBy("branch").agg(
        F.ceil(F.count_if(is_row) / tile_rows).alias("row_blocks"),
        F.ceil(F.count_if(~is_row) / tile_rows).alias("query_blocks"),
    )
    matched_df = skew_safe_join(combined_df, blocks_df, ["branch"], ["id"]).filter(
        "row_blocks > 0 AND query_blocks > 0"
    )
    block = F.pmod(
        F.xxhash64("id"),
        F.when(is_row, F.col("row_blocks")).otherwise(F.col("query_blocks")),
    )
    n_replicas = F.when(is_row, F.col("query_blocks")).otherwise(F.col("row_blocks"))
    replicas_df = matched_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    partner = F.col("partner")
    stride = F.col("query_blocks")
    tile_id = F.shiftleft("branch", 40) + F.when(
        is_row, block * stride + partner
    ).otherwise(partner * stride + block)
    tiles_df = repartition_for_compute(
        replicas_df.select(tile_id.alias("tile"), "id", "vector", "is_row", "leaves"),
        ["tile"],
    )

    def rank_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            for start, end in pairwise(get_run_offsets(batch["tile"].to_numpy())):
                first_row = start + batch["is_row"][start:end].false_count
                yield from _rank_tile(
                    batch[start:first_row], batch[first_row:end], k, leaves_per_tree
                )

    return tiles_df.sortWithinPartitions("tile", "is_row").mapInArrow(
        rank_tiles, PARTIAL_RANKING_SCHEMA
    )


def _rank_tile(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int, leaves_per_tree: int
) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    candidates = Vectors.of(rows)
    rows_by_leaf = _group_rows_by_leaf(rows)
    batch_size = max(_MAX_PAIRS_PER_BATCH // len(rows), 1)
    for query_batch in (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ):
        blocks_by_tree = defaultdict(list)
        for leaf, query_idx in _group_rows_by_leaf(query_batch).items():
            if leaf in rows_by_leaf:
                blocks_by_tree[leaf // leaves_per_tree].append(
                    (query_idx, rows_by_leaf[leaf])
                )
        yield rerank(Vectors.of(query_batch), candidates, blocks_by_tree.values(), k)


def _group_rows_by_leaf(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    """Map each leaf id to the indices of its rows in the batch."""
    leaves = batch["leaves"].flatten().to_numpy()
    order = np.argsort(leaves)
    row_idx = np.repeat(
        np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy()
    )[order]
    return {
        leaves.item(order[start]): row_idx[start:end]
        for start, end in pairwise(get_run_offsets(leaves[order]))
    }
