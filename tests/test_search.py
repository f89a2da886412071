"""Tests for the cell index and for each search strategy against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptmill.models.offline import HASHING_EMBEDDER
from promptmill.operators import hot_keys
from promptmill.operators.corpus.chunking import ChunkingConfig
from promptmill.operators.retrieval import scoring, search, tiles
from promptmill.operators.retrieval.cells import CellIndex
from promptmill.operators.retrieval.embedding import Vectors, embed_queries
from promptmill.operators.retrieval.hits import enrich_hits
from promptmill.operators.retrieval.scoring import best_pairs
from tests.support import plain
from tests.support.helpers import (
    assert_rows_equal,
    get_executed_plan,
    records,
    collect_rows,
)


def embeddings(data_dir: str, table: str) -> dict:
    return {
        next(iter(row.values())): row["embedding"] for row in records(data_dir, table)
    }


def make_vectors(spark, key: str, matrix) -> Vectors:
    rows = list(enumerate(np.asarray(matrix, np.float32).tolist()))
    return Vectors(
        spark.createDataFrame(rows, f"{key} bigint, embedding array<float>"),
        [key],
        len(matrix[0]),
    )


def check_hits_and_get_recall(
    hits: list[tuple], ground_truth: dict, k: int = 4
) -> float:
    """Check hit counts, ordering and scores against the ground truth; return recall@k, allowing for ties."""
    retrieved, in_top_k = defaultdict(dict), []
    for query, rank, key, score in sorted(hits):
        assert rank == len(retrieved[query]) + 1
        retrieved[query][key] = score
    assert retrieved.keys() <= ground_truth.keys()
    for query, ranked in ground_truth.items():
        true_scores = {key: score for key, score in ranked if key in retrieved[query]}
        assert list(retrieved[query]) == list(true_scores) and len(true_scores) == min(
            k, len(ranked)
        )
        assert retrieved[query] == pytest.approx(true_scores, abs=1e-9)
        in_top_k += [
            score >= ranked[:k][-1][1] - 1e-6 for score in true_scores.values()
        ]
    return float(np.mean(in_top_k))


def test_ties_break_by_smaller_key_and_zero_vectors_never_match(spark):
    index = make_vectors(
        spark, "doc", [[0, 0], [2, 0.0001], [1, 0], [3, 4], [0, 1], [-1, 0]]
    )
    hits = search.similarity_join(make_vectors(spark, "query", [[1, 0], [0, 0]]), index)
    assert_rows_equal(
        hits.select("rank", "doc", F.round("score", 6)),
        [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.6), (4, 4, 0.0)],
    )


def test_large_index_streams_through_bounded_tiles_without_extra_shuffles(
    spark, monkeypatch
):
    def spy_best_of_stream(queries, batches, dimension, k):
        batches = list(batches)
        assert len(queries) <= 100 and sum(map(len, batches)) <= 1500
        n_streamed.add(sum(map(len, batches)))
        return scoring.best_of_stream(queries, batches, dimension, k)

    n_streamed = spark.sparkContext.accumulator(0)
    for name, value in {
        "VECTORS_PER_CELL": 10,
        "MIN_QUERIES_TO_PRUNE": 0,
        "CellIndex": None,
    }.items():
        monkeypatch.setattr(search, name, value)
    for name, n_rows in {
        "BLOCK_NUMBERS": 80,
        "SHARD_NUMBERS": 1400,
        "PIECE_NUMBERS": 100,
    }.items():
        monkeypatch.setattr(tiles, name, 4 * n_rows)
    monkeypatch.setattr(tiles, "best_of_stream", spy_best_of_stream)
    # Small integers produce many duplicates, ties and zero vectors.
    queries, docs = np.split(np.random.default_rng(0).integers(-2, 3, (2620, 4)), [120])
    hits = search.partitioned_similarity_join(
        make_vectors(spark, "query", queries), make_vectors(spark, "doc", docs)
    )
    expected = plain.brute_force_knn(
        dict(enumerate(queries.tolist())), dict(enumerate(docs.tolist())), 4
    )
    assert_rows_equal(
        collect_rows(hits),
        [
            (key, rank, *hit)
            for key, top_k in expected.items()
            for rank, hit in enumerate(top_k, 1)
        ],
    )
    assert n_streamed.value == 2 * len(docs)


def test_enrich_hits_avoids_sort_and_broadcast_above_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = session.range(50).selectExpr("id AS doc", "string(id) AS text")
    hits = session.range(6).selectExpr("id AS query", "id % 3 * 30 AS doc")
    enriched = enrich_hits(
        hits, hot_keys.MAX_BROADCAST_ROWS + 1, texts, ["doc"], ["text"]
    )
    assert "Sort" not in get_executed_plan(
        enriched
    ) and "Broadcast" not in get_executed_plan(enriched)
    assert_rows_equal(
        enriched, [(0, 0, "0"), (1, 30, "30"), (3, 0, "0"), (4, 30, "30")]
    )


@pytest.mark.parametrize("within", [None, "group"])
def test_search_on_clustered_vectors_is_exact_and_prunes_most_pairs(
    spark, monkeypatch, within
):
    def count_scored_pairs(queries, docs):
        n_scored.add(len(queries) * len(docs))
        return (queries @ docs.T).max(axis=1)

    n_scored = spark.sparkContext.accumulator(0)
    rng = np.random.default_rng(0)
    monkeypatch.setattr(scoring, "_highest_scores", count_scored_pairs)
    points = rng.normal(size=(12, 16))[rng.integers(12, size=9500)] + rng.normal(
        0, 0.05, (9500, 16)
    )
    matrices = dict(zip(["query", "doc"], np.split(points.astype(np.float32), [1500])))
    tables = [make_vectors(spark, key, matrix) for key, matrix in matrices.items()]
    tables = [
        table.with_frame(table.frame.withColumn("group", F.lit("all")))
        for table in tables
    ]
    hits = collect_rows(search.partitioned_similarity_join(*tables, within=within))
    expected = plain.brute_force_knn(
        *(dict(enumerate(matrix.tolist())) for matrix in matrices.values()), 16
    )
    assert_rows_equal(
        hits,
        [
            (query, rank, *hit)
            for query, top_k in expected.items()
            for rank, hit in enumerate(top_k, 1)
        ],
    )
    assert 0 < n_scored.value < 0.2 * 1500 * 8000


@pytest.mark.parametrize("k", [1, 4, 300])
@pytest.mark.parametrize("kind", ["clustered", "sparse", "copies", "orthogonal"])
def test_best_pairs_returns_exact_top_k_across_vector_distributions(kind, k):
    rng, shape = np.random.default_rng(3), (3400, 64)
    points = {
        "clustered": rng.normal(size=(9, 64))[rng.integers(9, size=3400)]
        + rng.normal(0, 0.4, shape),
        "sparse": (rng.random(shape) < 0.03) + np.eye(64)[rng.integers(64, size=3400)],
        "copies": rng.normal(size=(3, 64))[rng.integers(3, size=3400)]
        + rng.normal(0, 7e-4, shape),
        "orthogonal": np.eye(64)[
            np.r_[rng.integers(8, size=400), rng.integers(8, 64, 3000)]
        ],
    }[kind]
    queries, docs = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [400]
    )
    [(_, doc_indices)] = best_pairs(k)(queries, docs)
    expected = np.argsort(-np.floor(queries @ docs.T * 1e6 + 0.5), kind="stable")[:, :k]
    assert np.array_equal(doc_indices.reshape(400, k), expected)


def test_sparse_queries_are_scored_only_on_nonzero_dimensions(monkeypatch):
    def record_dimensions(queries, docs):
        dimensions.append(docs.shape[1])
        return (queries @ docs.T).max(axis=1)

    dimensions, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(scoring, "_highest_scores", record_dimensions)
    docs = rng.choice([-1 / 8, 1 / 8], (500, 64))
    list(best_pairs(4)(np.eye(64)[:10], docs))
    assert dimensions and max(dimensions) <= 10


def test_duplicate_queries_are_scored_once_and_all_return_hits(spark, monkeypatch):
    def count_scored_queries(queries, docs):
        n_scored.add(len(queries))
        return best_pairs(4)(queries, docs)

    n_scored = spark.sparkContext.accumulator(0)
    rng = np.random.default_rng(0)
    monkeypatch.setattr(search, "MIN_QUERIES_TO_PRUNE", 100)
    monkeypatch.setattr(search, "best_pairs", lambda k: count_scored_queries)
    distinct_queries, docs = np.split(rng.normal(size=(55, 8)).astype(np.float32), [5])
    queries = np.vstack([distinct_queries[rng.integers(5, size=300)], np.zeros((2, 8))])
    hits = search.partitioned_similarity_join(
        make_vectors(spark, "query", queries), make_vectors(spark, "doc", docs)
    )
    expected = plain.brute_force_knn(
        dict(enumerate(queries.tolist())), dict(enumerate(docs.tolist())), 8
    )
    assert_rows_equal(
        hits,
        [
            (query, rank, *hit)
            for query, top_k in expected.items()
            for rank, hit in enumerate(top_k, 1)
        ],
    )
    assert n_scored.value == 5


@pytest.mark.parametrize("max_numbers", [0, search.MAX_BROADCAST_NUMBERS])
def test_single_pass_search_over_chunk_sizes_matches_separate_searches(
    spark, monkeypatch, max_numbers
):
    texts = [
        None,
        "",
        "red lid",
        "the lid is loose and the rice is soft " * 9,
        "soft rice\n\nloose red handle " * 5,
    ]
    docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, page_content string"
    )
    questions = spark.createDataFrame(
        [(1, "loose lid"), (2, "soft rice")], "query long, text string"
    )
    search_args = (
        embed_queries(questions, ["query"], "text", HASHING_EMBEDDER),
        docs,
        ["doc_id"],
        HASHING_EMBEDDER,
    )
    hits_by_size = {
        size: collect_rows(search.search_documents(*search_args, ChunkingConfig(size)))
        for size in (20, 150)
    }
    monkeypatch.setattr(search, "MAX_BROADCAST_NUMBERS", max_numbers)
    combined = search.search_in_chunk_sizes(*search_args, [150, 20])
    assert not max_numbers or get_executed_plan(combined).count("Scan ") == 1
    assert_rows_equal(
        combined,
        [
            (query, size, *hit)
            for size, hits in hits_by_size.items()
            for query, *hit in hits
        ],
    )


def test_scaled_duplicates_do_not_leave_cells_empty(spark):
    directions = np.random.default_rng(2).integers(-9, 9, (6, 8))
    vectors = make_vectors(
        spark, "id", [*(directions[0] * scale for scale in range(1, 200)), *directions]
    )
    assert np.count_nonzero(CellIndex.build(vectors, n_cells=4, settle=True).sizes) == 4
    assert sorted(CellIndex.build(vectors, n_cells=9, settle=True).sizes) == [
        1,
        1,
        1,
        1,
        1,
        200,
    ]


def test_similarity_join_rejects_dimension_mismatch_and_key_name_collision(spark):
    queries = make_vectors(spark, "id", [[1, 0]])
    with pytest.raises(ValueError, match="length 3"):
        search.similarity_join(queries, make_vectors(spark, "doc", [[1, 0, 0]]))
    with pytest.raises(ValueError, match="rename"):
        search.similarity_join(queries, queries)
