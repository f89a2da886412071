"""Jobs for loading, chunking, profiling and sampling text."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.columns import union_by_name
from promptmill.functions.text import word_count
from promptmill.models.tokenizers import (
    WORD_TOKENIZER,
    Tokenizer,
    installed_subword_tokenizer,
)
from promptmill.operators.corpus import chunking as chunk_ops, documents
from promptmill.operators.corpus.chunking import ChunkingConfig, chunk_documents
from promptmill.operators.corpus.sampling import limit_rows, sample_rows
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "load_review_documents",
    "load_and_chunk_reviews",
    "chunk_with_overlap",
    "corpus_counts",
    "project_reviews",
    "limit_reviews",
    "sample_reviews",
    "count_tokens",
    "approx_token_quantiles",
]

log = logging.getLogger(__name__)


def read_review_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``review_id``, the given columns and the review text as ``page_content``."""
    reviews = read_table(spark, data_dir, "reviews", "review_id", *columns, "review")
    return reviews.withColumnRenamed("review", "page_content")


def load_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each review as a document, with its other columns as typed metadata."""
    return documents.load_documents(
        read_table(spark, data_dir, "reviews"), "review_id", "review"
    )


def load_and_chunk_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Split each review into chunks (at most 3000 characters by default) and write them to the ``chunks`` table."""
    reviews = read_review_texts(spark, data_dir, "title").withColumnRenamed(
        "title", "product"
    )
    chunks = chunk_documents(reviews, chunking).select(
        "review_id", "chunk_no", "product", "page_content"
    )
    observation = Observation()
    table = JobOutput(spark, output_dir).table("chunks")
    stored_chunks = table.replace(
        chunks.observe(observation, F.count("*").alias("n_chunks"))
    )
    log.info("Stored %d chunks in %s", observation.get["n_chunks"], table.path)
    return stored_chunks


def chunk_with_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    chunking: ChunkingConfig = ChunkingConfig(size=500, overlap=100),
) -> DataFrame:
    """Split long documents into small overlapping chunks, preserving the language and source columns."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents", "doc_id", "lang", "source", "text")
    )
    chunks = chunk_documents(docs.withColumnRenamed("text", "page_content"), chunking)
    return chunks.select("doc_id", "chunk_no", "lang", "source", "page_content")


def corpus_counts(
    spark: SparkSession, data_dir: str, *, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Count reviews and their chunks, to estimate the size and cost of an indexing run."""
    counts = chunk_ops.corpus_counts(read_review_texts(spark, data_dir), chunking)
    return counts.withColumnRenamed("n_documents", "n_reviews")


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the review columns that prompts need, renamed to match the template variables."""
    reviews = read_table(
        spark, data_dir, "reviews", "review_id", "title", "brand", "review"
    )
    return reviews.withColumnRenamed("title", "product")


def limit_reviews(spark: SparkSession, data_dir: str, *, n: int = 1000) -> DataFrame:
    """Return the ``n`` reviews with the smallest IDs as a deterministic subset."""
    return limit_rows(project_reviews(spark, data_dir), "review_id", n)


def sample_reviews(
    spark: SparkSession, data_dir: str, *, n: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of reviews, for testing prompts."""
    sample = sample_rows(project_reviews(spark, data_dir), "review_id", n, seed)
    return sample.select("draw_no", "review_id", "product", "review")


def count_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Count the characters, words and model tokens in each review."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "review")
    )
    token_counts = documents.count_tokens(
        reviews, "review", tokenizer or installed_subword_tokenizer()
    )
    review = F.col("review")
    return token_counts.select(
        "review_id",
        F.length(review).alias("n_chars"),
        word_count(review).alias("n_words"),
        "n_tokens",
    )


def approx_token_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    percents: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Estimate token count quantiles for reviews, chat messages and questions, to choose chunk sizes and budgets.

    The quantiles come from mergeable sketches and have a rank error of at most 0.01%.
    """

    def count_table_tokens(table: str, text_col: str, *key_cols: str) -> DataFrame:
        texts = read_table(spark, data_dir, table, *key_cols, text_col).dropna(
            subset=[text_col]
        )
        token_counts = documents.count_tokens(texts, text_col, tokenizer).drop(text_col)
        deduplicated = token_counts.distinct() if key_cols else token_counts
        return deduplicated.select(F.lit(table).alias("source_name"), "n_tokens")

    sources = [
        count_table_tokens("reviews", "review"),
        count_table_tokens("chat_messages", "text", "conv_id", "turn"),
        count_table_tokens("tutor_questions", "question"),
    ]
    quantiles = F.percentile_approx(
        "n_tokens", [percent / 100 for percent in percents], accuracy=10_000
    )
    summary = (
        union_by_name(sources)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("n_texts"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
    )
    exploded = summary.select(
        "source_name", "n_texts", F.explode("quantiles").alias("percent", "n_tokens")
    )
    return exploded.select("source_name", "percent", "n_texts", "n_tokens")
