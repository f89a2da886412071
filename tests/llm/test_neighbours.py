"""Tests for forest-based approximate nearest neighbour search against brute force."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from promptmill.llm import jobs
from promptmill.llm.neighbours.forest import Forest
from promptmill.llm.neighbours.ranking import Vectors, rerank
from promptmill.llm.neighbours.search import ForestSettings, find_nearest_neighbours
from promptmill.llm.neighbours.tiles import with_branches
from tests.llm.support import with_conflicting_columns
from tests.support.helpers import (
    assert_rows_equal,
    get_executed_plan,
    records,
    collect_rows,
)


def check_hits_and_get_recall(
    hits: list[tuple], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that each query has ``k`` distinct, correctly scored and ranked hits, and return recall@k."""
    hits_by_query, in_top_k = defaultdict(list), []
    for query_id, rank, vec_id, score in sorted(hits):
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            math.fsum(matrix[query_id] * matrix[vec_id]), rel=1e-12
        )
    assert list(hits_by_query) == list(query_ids)
    for query_id, ranked in hits_by_query.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == k
        kth_best = np.sort(np.delete(matrix @ matrix[query_id], query_id))[-k]
        in_top_k += [-neg_score >= kth_best - 1e-9 for neg_score, _ in ranked]
    return fmean(in_top_k)


def test_job_meets_recall_target(spark, sample_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"]) for row in records(sample_dir, "embeddings")
    )
    matrix = np.array([vector for _, vector in rows])
    hits = collect_rows(jobs.embedding_neighbours(spark, sample_dir))
    assert check_hits_and_get_recall(hits, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_probes_few_leaves_on_clustered_data_with_varying_norms_duplicates_and_small_tiles(
    spark, caplog
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 24))[rng.integers(60, size=6000)] + rng.normal(
        0, 0.2, (6000, 24)
    )
    matrix *= rng.uniform(0.8, 1.2, (6000, 1))
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(matrix)})
    )
    with caplog.at_level("INFO", "promptmill"):
        settings = ForestSettings(leaf_rows=32, tile_values=24 * 100)
        hits = collect_rows(
            find_nearest_neighbours(
                df.filter("vec_id % 5 = 0"), df, 10, settings=settings
            )
        )
    n_visited, n_leaves, *_ = caplog.records[-1].args
    assert (
        check_hits_and_get_recall(hits, matrix, range(0, 6000, 5), 10) >= 0.9
        and n_visited < n_leaves / 40
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 5.0]),
        (4, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, (None, [7.0, 7.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    hits_df = find_nearest_neighbours(
        df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), df, 20
    )
    assert_rows_equal(hits_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_probe_order_starts_at_query_leaves_and_visits_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(256, 6))
    forest = Forest.fit(sample, n_trees=3, depth=4)
    assert set(np.bincount(forest.leaves(sample).ravel())) == {16}
    probe_order = list(forest.leaves_by_promise(sample[7]))
    assert probe_order[:3] == forest.leaves(sample)[7].tolist() and sorted(
        probe_order
    ) == list(range(48))


def test_trees_sharing_a_trunk_assign_same_branch_but_different_leaves():
    sample = np.random.default_rng(2).normal(size=(512, 6))
    leaf_indices = (
        Forest.fit(sample, n_trees=4, depth=5, trees_per_trunk=2, own_levels=2)
        .leaves(sample)
        .T
        % 32
    )
    branches = leaf_indices >> 2
    assert (branches[0] == branches[1]).all() and (branches[2] == branches[3]).all()
    assert (branches[0] != branches[2]).any() and (
        leaf_indices[0] != leaf_indices[1]
    ).any()


def test_leaves_are_grouped_by_branch_in_one_pass(spark):
    forest = Forest.fit(
        np.random.default_rng(3).normal(size=(64, 2)),
        4,
        depth=3,
        trees_per_trunk=2,
        own_levels=1,
    )
    selected_leaves = {1.0: [31, 0, 9, 2, 1], 2.0: [16]}
    df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.0])], "id long, vector array<double>"
    ).coalesce(1)
    assigned_df = with_branches(
        df,
        forest,
        lambda vectors: [selected_leaves[first_coord] for first_coord in vectors[:, 0]],
    )
    groups_df = assigned_df.selectExpr("id", "inline(branches)")
    assert get_executed_plan(groups_df).count("find_branches") == 1
    assert_rows_equal(
        groups_df, [(1, 0, [0, 9, 1]), (1, 1, [2]), (1, 7, [31]), (2, 4, [16])]
    )


def test_rerank_deduplicates_candidates_across_trees():
    candidates = Vectors(np.arange(1, 5), np.array([[4.0], [3.0], [2.0], [1.0]]))
    query_indices = np.array([0])
    trees = [
        [(query_indices, np.array([0, 1]))],
        [(query_indices, np.array([0, 1]))],
        [(query_indices, np.array([1, 2, 3]))],
    ]
    ranking = rerank(Vectors(np.array([9]), np.ones((1, 1))), candidates, trees, 3)
    assert ranking.to_pylist() == [
        {"query_id": 9, "vec_ids": [1, 2, 3], "scores": [4.0, 3.0, 2.0]}
    ]
