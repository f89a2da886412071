"""Tests for the trained classifiers and embedder, evaluated on held-out data."""

import random
import tracemalloc
from datetime import UTC, datetime
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from promptmill.models.embedders import EmbeddingSession
from promptmill.operators.learning import word_vectors
from promptmill.operators.learning.classifier import TextClassifier
from promptmill.operators.learning.word_vectors import (
    learn_word_vectors,
    word_vector_embedder,
)
from promptmill.plans import learning
from tests.support import plain
from tests.support.helpers import assert_rows_equal, records, collect_rows

CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)
IS_NEGATIVE_BY_RATING = {1: True, 2: True, 4: False, 5: False}

# Maps each job to its (table, text column, timestamp column, label function).
JOBS = {
    learning.learned_router: (
        "tutor_questions",
        "question",
        "asked_at",
        lambda row: row["route_label"],
    ),
    learning.learned_language_detector: (
        "reviews",
        "review",
        "posted_at",
        lambda row: row["declared_language"],
    ),
    learning.learned_bad_reviews: (
        "reviews",
        "review",
        "posted_at",
        lambda row: IS_NEGATIVE_BY_RATING.get(row["rating"]),
    ),
}


def check_and_get_holdout_predictions(spark, data_dir, job) -> list[tuple]:
    """Check training flags and per-text prediction consistency; return held-out (label, prediction) pairs."""
    table, text_col, time_col, get_label = JOBS[job]
    results = {row[0]: row[-2:] for row in collect_rows(job(spark, data_dir))}
    prediction_by_text = {None: "DEFAULT" if job is learning.learned_router else None}
    holdout = []
    for row in records(data_dir, table):
        text, label = row[text_col], get_label(row)
        if text is None and job is learning.learned_bad_reviews:
            continue
        in_training, prediction = results.pop(next(iter(row.values())))
        is_labeled = text is not None and label is not None
        assert in_training is (
            is_labeled and row[time_col] is not None and row[time_col] < CUTOFF
        )
        assert prediction_by_text.setdefault(text, prediction) == prediction
        assert text is None or prediction is not None
        if is_labeled and not in_training:
            holdout.append((label, prediction))
    assert not results
    return holdout


@pytest.mark.parametrize(
    ("job", "floor"),
    [(learning.learned_router, 0.70), (learning.learned_language_detector, 0.93)],
)
def test_holdout_accuracy(spark, sample_dir, job, floor):
    assert (
        fmean(
            label == pred
            for label, pred in check_and_get_holdout_predictions(spark, sample_dir, job)
        )
        >= floor
    )


def test_router_accuracy_improves_with_more_training_data(spark, sample_dir):
    holdout = check_and_get_holdout_predictions(
        spark, f"{sample_dir}/../sf0.1", learning.learned_router
    )
    assert fmean(label == pred for label, pred in holdout) >= 0.88


def test_negative_review_classifier_balanced_accuracy(spark, sample_dir):
    holdout = check_and_get_holdout_predictions(
        spark, sample_dir, learning.learned_bad_reviews
    )
    assert (
        fmean(
            fmean(pred == target for label, pred in holdout if label == target)
            for target in (True, False)
        )
        >= 0.75
    )


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_rows_get_consistent_predictions(spark, awkward_dir, job):
    assert check_and_get_holdout_predictions(spark, awkward_dir, job)


@pytest.mark.parametrize("labels", [[], ["only"]])
def test_classifier_handles_fewer_than_two_classes(spark, tmp_path, labels):
    examples = spark.createDataFrame(
        [("a", None), *(("a", label) for label in labels)], "text string, label string"
    )
    TextClassifier(spark, str(tmp_path)).train(examples, "text", "label")
    predictions = TextClassifier(spark, str(tmp_path)).predict(
        spark.createDataFrame([("b",), (None,)], ["t"]), "t", "p"
    )
    assert_rows_equal(predictions, [("b", labels[0] if labels else None), (None, None)])


def test_classifier_handles_thousands_of_classes(spark, tmp_path):
    examples = spark.range(5000).withColumn("text", F.concat(F.lit("item"), "id"))
    classifier = TextClassifier(spark, str(tmp_path))
    classifier.train(examples, "text", "id")
    predictions = classifier.predict(examples.filter("id % 100 = 99"), "text", "guess")
    assert_rows_equal(
        predictions.select("id", "guess"),
        [(label, label) for label in range(99, 5000, 100)],
    )


def test_review_is_retrieved_by_any_of_its_rare_words(spark, tmp_path):
    rng = random.Random(3)
    common_words = "the a it is was good bad cheap solid works broke fast slow kettle tent lamp".split()
    texts = [
        " ".join([*rng.sample(common_words, 8), *(f"x{n}y{m}" for m in range(4))])
        for n in range(3000)
    ]
    reviews = spark.createDataFrame(list(enumerate(texts)), ["review_id", "review"])
    reviews.selectExpr("*", "'' AS title", "'' AS brand").write.parquet(
        f"{tmp_path}/reviews.parquet"
    )
    questions = [(n, f"is the X{n}Y{n % 4} good?") for n in range(0, 3000, 61)]
    spark.createDataFrame(questions, ["query_id", "question"]).write.parquet(
        f"{tmp_path}/review_questions.parquet"
    )
    hits = learning.learned_text_embedder(spark, str(tmp_path)).filter(
        "query_id = review_id"
    )
    assert_rows_equal(hits.select("query_id"), [question[:1] for question in questions])


def test_learned_embedder_matches_related_texts_without_word_overlap(spark):
    topics = [
        "kettle boil water tea steam",
        "tent pole camp peg canvas",
        "lamp bulb light shade glow",
    ]
    rng = random.Random(5)
    corpus = [
        (" ".join(["the", *rng.sample(topic.split(), 3)]),) for topic in topics * 60
    ] + [(None,), ("?",)]
    embedder = word_vector_embedder(
        learn_word_vectors(spark.createDataFrame(corpus, ["text"]), "text", dimension=3)
    )
    embed = embedder.connect()
    questions = embed(["Kettle?", "tent", "the lamp", "unheard"])
    texts = embed(["tea water", "the peg", "bulb glow"])
    hits = plain.brute_force_knn(
        dict(enumerate(questions.tolist())),
        dict(enumerate(texts.tolist())),
        embedder.dimension,
        k=1,
    )
    assert [
        [key for key, score in top_k if score > 0.25] for top_k in hits.values()
    ] == [[0], [1], [2], []]


def test_word_vectors_are_independent_of_sub_batch_size(spark, monkeypatch):
    def train_and_flatten() -> list[float]:
        table = learn_word_vectors(texts, "text", dimension=2, n_buckets=32, n_passes=1)
        return [
            abs(value)
            for _, weight, vector in sorted(collect_rows(table))
            for value in (weight, *vector)
        ]

    texts = spark.range(60, numPartitions=1).selectExpr(
        "concat('a', id % 3, ' b', id % 7, ' c', id) AS text"
    )
    full_batch_result = train_and_flatten()
    monkeypatch.setattr(word_vectors, "_TEXTS_AT_ONCE", 7)
    assert train_and_flatten() == pytest.approx(full_batch_result, abs=1e-5)


def test_learned_embedder_peak_memory_is_bounded(spark):
    table = spark.range(32).selectExpr(
        "id AS bucket", "1.0D AS weight", "array_repeat(float(id), 128) AS vector"
    )
    session = EmbeddingSession(word_vector_embedder(table))
    texts = [f"a{i} b{i} c{i} d{i}" for i in range(10_000)]
    tracemalloc.start()
    try:
        vectors = session.embed(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * vectors.nbytes
