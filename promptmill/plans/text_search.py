"""Jobs for text indexing, similarity search and retrieval-based question answering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.models.chat import ChatModel
from promptmill.models.embedders import Embedder
from promptmill.models.offline import DIGEST_MODEL, HASHING_EMBEDDER
from promptmill.operators.corpus.chunking import ChunkingConfig
from promptmill.operators.generation.inference import CALL_ERROR, store_replies
from promptmill.operators.retrieval.answering import retrieval_qa
from promptmill.operators.retrieval.containment import find_containing_documents
from promptmill.operators.retrieval.embedding import embed_queries, embed_texts
from promptmill.operators.retrieval.indexing import (
    ChunkIndex,
    IndexSource,
    index_tables,
)
from promptmill.operators.retrieval.search import (
    DEFAULT_K,
    search_documents,
    search_in_chunk_sizes,
    similarity_join,
    similarity_search,
)
from promptmill.plans.corpus import read_review_texts
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "review_index_build",
    "review_index_refresh",
    "index_several_tables",
    "embed_searches",
    "review_similarity_search",
    "review_question_answering",
    "passage_search",
    "chunk_size_recall",
]

EDIT_COLUMNS = ("review_id", "revision", "deleted", "title", "brand", "review")
REFRESHED_COLUMNS = (
    "review_id",
    "chunk_no",
    "revision",
    "title",
    "brand",
    "page_content",
    "embedding",
)


def review_index(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    embedder: Embedder,
    rebuild: bool = False,
) -> ChunkIndex:
    """Return the review chunk index in ``output``, building it if it is missing or ``rebuild`` is set."""
    index = ChunkIndex(
        spark,
        output.path("review_index"),
        ["review_id"],
        embedder,
        source=data_dir.rstrip("/"),
    )
    if rebuild or not index.exists():
        index.build(
            repartition_small_scan(read_review_texts(spark, data_dir, "title", "brand"))
        )
    return index


def search_standing_questions(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    embedder: Embedder,
    k: int,
    rebuild: bool = False,
) -> DataFrame:
    """Return the ``k`` nearest review chunks, with title and text, for each row of ``review_questions``."""
    index = review_index(spark, data_dir, output, embedder, rebuild).vectors()
    questions = read_table(spark, data_dir, "review_questions", "query_id", "question")
    queries = embed_queries(questions, ["query_id"], "question", embedder)
    return similarity_join(queries, index, k, ["title", "page_content", "embedder"])


def source_list_columns() -> list[Column]:
    """Return the review IDs and chunk numbers in ``sources`` as two parallel array columns."""
    sources = F.col("sources")
    return [
        sources["review_id"].alias("source_review_ids"),
        sources["chunk_no"].alias("source_chunk_nos"),
    ]


def review_index_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Index all reviews as embedded chunks with their title and brand. A rerun overwrites the index."""
    index = review_index(
        spark, data_dir, JobOutput(spark, output_dir), embedder, rebuild=True
    )
    columns = [
        "review_id",
        "chunk_no",
        "title",
        "brand",
        "page_content",
        "embedding",
        "norm",
        "embedder",
    ]
    return index.vectors().frame.select(columns)


def review_index_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
    compact: bool = False,
) -> DataFrame:
    """Apply inserts, updates and deletes to the review index, embedding only new and changed reviews.

    ``compact`` also rewrites the index, which speeds up searches once many reviews have changed.
    """
    index = review_index(spark, data_dir, JobOutput(spark, output_dir), embedder)
    edits = read_table(spark, data_dir, "review_edits", *EDIT_COLUMNS)
    index.refresh(edits.withColumnRenamed("review", "page_content"))
    if compact:
        index.compact()
    return index.vectors().frame.select(*REFRESHED_COLUMNS)


def index_several_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
    sources: Sequence[IndexSource] | None = None,
) -> DataFrame:
    """Write a single index over ``sources``, which defaults to reviews, support messages and documents."""
    if sources is None:
        reviews = repartition_small_scan(
            read_table(spark, data_dir, "reviews", "review_id", "review")
        )
        support_messages = read_table(
            spark, data_dir, "support_messages", "message_id", "text"
        ).distinct()
        sources = [
            IndexSource("reviews", reviews, "review_id", "review"),
            IndexSource("support_messages", support_messages, "message_id", "text"),
            IndexSource(
                "documents", _read_documents(spark, data_dir), "doc_id", "page_content"
            ),
        ]
    index = index_tables(sources, embedder, JobOutput(spark, output_dir).path("index"))
    return index.frame.select(*index.keys, "page_content", "embedding", "norm")


def embed_searches(
    spark: SparkSession, data_dir: str, *, embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    """Embed the shoppers' questions with the same embedder as the index."""
    searches = read_table(spark, data_dir, "shopper_searches", "search_id", "question")
    return embed_texts(searches, "question", embedder).drop("question")


def review_similarity_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
    question: str = "what do owners think of the rice cooker lid?",
    k: int = DEFAULT_K,
) -> DataFrame:
    """Find the ``k`` review chunks most similar to ``question``."""
    index = review_index(
        spark, data_dir, JobOutput(spark, output_dir), embedder
    ).vectors()
    extra_cols = ["title", "brand", "page_content"]
    return similarity_search(index, question, embedder, k, extra_cols).select(
        "rank", *index.keys, *extra_cols, "score"
    )


def review_question_answering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    embedder: Embedder = HASHING_EMBEDDER,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Answer each question in ``review_questions`` from the most similar review chunks, and list the sources."""
    output = JobOutput(spark, output_dir)
    questions = read_table(spark, data_dir, "review_questions", "query_id", "question")
    index = review_index(spark, data_dir, output, embedder).vectors()
    qa_results = retrieval_qa(questions, ["query_id"], index, embedder, model, k)
    answers = qa_results.select(
        "query_id", *source_list_columns(), "context", "answer", CALL_ERROR
    )
    return store_replies(answers, output.table("answers"))


def passage_search(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
    chunking: ChunkingConfig = ChunkingConfig(),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Find the ``k`` most similar document chunks for each benchmark passage."""
    queries = embed_queries(
        _read_passages(spark, data_dir), ["item_id"], "text", embedder
    )
    return search_documents(
        queries, _read_documents(spark, data_dir), ["doc_id"], embedder, chunking, k
    )


def chunk_size_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
    chunk_sizes: Sequence[int] = (500, 3000),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compute search recall per chunk size and passage. A document is relevant if it contains the passage."""
    docs = _read_documents(spark, data_dir)
    passages = _read_passages(spark, data_dir)
    queries = embed_queries(passages, ["item_id"], "text", embedder)
    hits = search_in_chunk_sizes(queries, docs, ["doc_id"], embedder, chunk_sizes, k)
    chunk_size_col = F.explode(F.lit(list(chunk_sizes))).alias("chunk_size")
    relevant = find_containing_documents(passages, "text", docs).select(
        chunk_size_col, "item_id", "doc_id"
    )
    joined = relevant.join(hits, relevant.columns, "left")
    counts = (
        joined.groupBy(relevant.columns)
        .agg(F.min("rank").alias("rank"))
        .groupBy("chunk_size", "item_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count("rank").cast("int").alias("n_found"),
            F.min("rank").alias("first_rank"),
        )
    )
    trials = passages.select(chunk_size_col, "item_id")
    scored = trials.join(counts, trials.columns, "left").fillna(
        0, ["n_relevant", "n_found"]
    )
    return scored.withColumn("recall", F.try_divide("n_found", "n_relevant"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return docs.withColumnRenamed("text", "page_content")


def _read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark", "item_id", "text")
