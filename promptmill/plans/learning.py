"""Jobs that train small models on the input tables to replace language model and embedding service calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.scores import cosine_similarity
from promptmill.models.offline import HASHING_EMBEDDER
from promptmill.operators.generation.routing import DEFAULT_ROUTE
from promptmill.operators.learning.classifier import TextClassifier
from promptmill.operators.learning.word_vectors import (
    learn_word_vectors,
    word_vector_embedder,
)
from promptmill.operators.retrieval.hits import enrich_hits
from promptmill.operators.retrieval.search import DEFAULT_K
from promptmill.plans.text_search import search_standing_questions
from promptmill.plans.vector_search import review_vectors, service_vectors
from promptmill.sources.storage import checkpoint
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "learned_router",
    "learned_language_detector",
    "learned_bad_reviews",
    "learned_text_embedder",
    "compare_embedders",
]

# Rows at or after the cutoff are held out to evaluate the models on unseen text.
TRAIN_CUTOFF = "2024-10-01T00:00:00Z"


def learned_router(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_CUTOFF,
) -> DataFrame:
    """Predict each question's route with a classifier trained on the manual labels."""
    questions = read_table(
        spark,
        data_dir,
        "tutor_questions",
        "question_id",
        "question",
        "route_label",
        "asked_at",
    )
    in_train_period = F.col("asked_at") < F.to_timestamp(F.lit(train_before))
    predictions = _train_and_predict(
        questions, "question", F.col("route_label"), in_train_period, output_dir
    )
    route = F.coalesce("prediction", F.lit(DEFAULT_ROUTE))
    return predictions.select(
        "question_id", "in_training", route.alias("predicted_route")
    )


def learned_language_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_CUTOFF,
) -> DataFrame:
    """Predict each review's language with a classifier trained on the languages that reviewers declared."""
    reviews = read_table(
        spark,
        data_dir,
        "reviews",
        "review_id",
        "review",
        "declared_language",
        "posted_at",
    )
    in_train_period = F.col("posted_at") < F.to_timestamp(F.lit(train_before))
    predictions = _train_and_predict(
        reviews, "review", F.col("declared_language"), in_train_period, output_dir
    )
    return predictions.select(
        "review_id", "in_training", F.col("prediction").alias("language")
    )


def learned_bad_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_CUTOFF,
) -> DataFrame:
    """Flag negative reviews, including unrated ones, with a classifier trained on low and high star ratings."""
    reviews = read_table(
        spark,
        data_dir,
        "reviews",
        "review_id",
        "product_id",
        "review",
        "rating",
        "posted_at",
    )
    is_bad = F.when(F.col("rating").isin(1, 2), True).when(
        F.col("rating").isin(4, 5), False
    )
    in_train_period = F.col("posted_at") < F.to_timestamp(F.lit(train_before))
    reviews_with_text = reviews.dropna(subset=["review"])
    predictions = _train_and_predict(
        reviews_with_text, "review", is_bad, in_train_period, output_dir, balanced=True
    )
    predicted_label = F.coalesce("prediction", F.lit(False))
    return predictions.select(
        "review_id", "product_id", "in_training", predicted_label.alias("is_bad")
    )


def learned_text_embedder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dimension: int = 128,
    n_buckets: int = 16_384,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Train ``word_vectors`` on the reviews, rebuild the review index, and search it for each saved question."""
    output = JobOutput(spark, output_dir)
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "review"), reread=True
    )
    word_vectors = learn_word_vectors(reviews, "review", dimension, n_buckets)
    embedder = word_vector_embedder(output.table("word_vectors").replace(word_vectors))
    return search_standing_questions(spark, data_dir, output, embedder, k, rebuild=True)


def compare_embedders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compare the hits and relevance scores of the hashing and learned embedders for each saved question.

    Relevance is the mean cosine similarity between the external service's question and hit embeddings,
    over the pairs where both embeddings are valid.
    """
    output = JobOutput(spark, output_dir)
    searches = {
        "hash": search_standing_questions(spark, data_dir, output, HASHING_EMBEDDER, k),
        "learned": learned_text_embedder(spark, data_dir, output.path("learned"), k=k),
    }
    questions = service_vectors(spark, data_dir, "review_questions", "query_id")
    reference_vectors = review_vectors(spark, data_dir).frame.withColumnRenamed(
        "embedding", "found"
    )
    report = questions.frame.select("query_id")
    for name, results in searches.items():
        hits = checkpoint(results.select("query_id", "rank", "review_id"))
        ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "review_id")))[
            "review_id"
        ]
        rankings = hits.groupBy("query_id").agg(ranked_ids.alias(f"{name}_review_ids"))
        enriched_hits = enrich_hits(
            hits, questions.n_rows * k, reference_vectors, ["review_id"], ["found"]
        )
        relevance = F.avg(
            cosine_similarity("embedding", "found", questions.dimension)
        ).alias(f"{name}_relevance")
        scores = (
            enriched_hits.join(questions.frame, "query_id")
            .groupBy("query_id")
            .agg(relevance)
        )
        report = report.join(rankings, "query_id", "left").join(
            scores, "query_id", "left"
        )
    return report.withColumns(
        {
            f"{name}_review_ids": F.coalesce(f"{name}_review_ids", F.array())
            for name in searches
        }
    )


def _train_and_predict(
    df: DataFrame,
    text_col: str,
    label: Column,
    in_train_period: Column,
    output_dir: str | None,
    balanced: bool = False,
) -> DataFrame:
    """Train and save a classifier on the training period's labeled text; add ``in_training`` and ``prediction``."""
    in_training = (
        in_train_period & label.isNotNull() & F.col(text_col).isNotNull()
    ).eqNullSafe(True)
    flagged = repartition_small_scan(df).withColumn("in_training", in_training)
    classifier = TextClassifier(
        df.sparkSession, JobOutput(df.sparkSession, output_dir).path("classifier")
    )
    classifier.train(
        flagged.filter("in_training").withColumn("label", label),
        text_col,
        "label",
        balanced,
    )
    return classifier.predict(flagged, text_col, "prediction")
