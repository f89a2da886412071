"""Jobs that read their input tables as file streams. Rerun a job with the same ``output_dir`` to resume it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptmill.models.chat import ChatModel
from promptmill.models.embedders import Embedder
from promptmill.models.offline import DIGEST_MODEL, HASHING_EMBEDDER
from promptmill.models.tokenizers import WORD_TOKENIZER, Tokenizer
from promptmill.operators.conversations.resuming import final_memories
from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.operators.conversations.transcripts import MESSAGE_COLUMNS
from promptmill.operators.generation.chains import run_named_chain
from promptmill.operators.generation.inference import CALL_ERROR, store_replies
from promptmill.operators.generation.text_tasks import build_followup_steps
from promptmill.operators.retrieval.answering import (
    answer_from_context,
    assemble_context,
)
from promptmill.operators.retrieval.approximate import DEFAULT_RECALL, ApproximateSearch
from promptmill.operators.retrieval.cells import CellIndex
from promptmill.operators.retrieval.embedding import Vectors
from promptmill.operators.retrieval.search import DEFAULT_K
from promptmill.plans.corpus import read_review_texts
from promptmill.plans.extraction import REVIEW_FACTS
from promptmill.plans.memory import (
    SUMMARY_TAIL_TOKENS,
    TOKEN_BUDGET,
    WINDOW_EXCHANGES,
    read_messages,
)
from promptmill.plans.routing import read_routes
from promptmill.plans.text_search import EDIT_COLUMNS, REFRESHED_COLUMNS, review_index
from promptmill.plans.vector_search import SERVICE_DIMENSION, review_vectors
from promptmill.sources.storage import checkpoint
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import stream_table
from promptmill.streaming.conversations import (
    stream_memory,
    stream_memory_with_reset,
    stream_replies,
    stream_transcripts,
)
from promptmill.streaming.merges import FactTable
from promptmill.streaming.routing import stream_decisions
from promptmill.streaming.sinks import append_to_files, for_each_batch

__all__ = [
    "stream_buffer_memory",
    "stream_window_memory",
    "stream_token_memory",
    "stream_summary_memory",
    "stream_memory_idle_reset",
    "stream_chat_replies",
    "stream_review_followups",
    "stream_fact_extraction",
    "stream_route_dispatch",
    "stream_index_refresh",
    "stream_question_answering",
]


def stream_buffer_memory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a table of full conversation transcripts as messages arrive."""
    return stream_transcripts(
        _read_message_stream(spark, data_dir), JobOutput(spark, output_dir)
    )


def stream_window_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = WINDOW_EXCHANGES,
) -> DataFrame:
    """Emit a conversation's last ``k`` exchanges every time an exchange completes."""
    return stream_memory(
        _read_message_stream(spark, data_dir),
        MemoryPolicy.window(k),
        JobOutput(spark, output_dir),
    )


def stream_token_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = TOKEN_BUDGET,
) -> DataFrame:
    """Emit a conversation's token-limited memory every time an exchange completes."""
    policy = MemoryPolicy.tokens(max_tokens, tokenizer)
    return stream_memory(
        _read_message_stream(spark, data_dir), policy, JobOutput(spark, output_dir)
    )


def stream_summary_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = SUMMARY_TAIL_TOKENS,
) -> DataFrame:
    """Emit a conversation's running summary and latest messages every time an exchange completes."""
    policy = MemoryPolicy.summary(max_tokens, model, tokenizer)
    memories = stream_memory(
        _read_message_stream(spark, data_dir), policy, JobOutput(spark, output_dir)
    )
    return memories.select("conv_id", "turn", "summary", "history")


def stream_memory_idle_reset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = WINDOW_EXCHANGES,
    idle_minutes: float = 30,
) -> DataFrame:
    """Emit a conversation's last ``k`` exchanges, resetting its memory after ``idle_minutes`` of inactivity."""
    messages = _read_message_stream(spark, data_dir, "sent_at")
    return stream_memory_with_reset(
        messages, k, timedelta(minutes=idle_minutes), JobOutput(spark, output_dir)
    )


def stream_chat_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    k: int = WINDOW_EXCHANGES,
) -> DataFrame:
    """Reply to incoming chat inputs using the last ``k`` exchanges, initializing state from the stored history."""
    output = JobOutput(spark, output_dir)
    policy = MemoryPolicy.window(k)
    initial_state_table = output.table("starting_memories")
    if not initial_state_table.exists():
        store_replies(
            final_memories(read_messages(spark, data_dir), policy), initial_state_table
        )
    inputs = stream_table(spark, data_dir, "chat_exchanges", "conv_id", "seq", "input")
    exchanges = stream_replies(
        inputs, model, policy, output, initial_state_table.read()
    )
    return exchanges.select("conv_id", "seq", "history", "reply")


def stream_review_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Draft a follow-up message for each incoming review, in the review's original language."""
    reviews = stream_table(spark, data_dir, "reviews", "review_id", "review")
    # A micro-batch is often a single file, so repartition to avoid making all model calls in one task.
    reviews = reviews.repartition(spark.sparkContext.defaultParallelism, "review_id")
    output_columns = ["english_review", "summary", "followup_message"]
    drafts = run_named_chain(
        reviews, build_followup_steps("review", model), ["review"], output_columns
    ).drop("review")
    return append_to_files(drafts, JobOutput(spark, output_dir), "followups")


def stream_fact_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schema: StructType = REVIEW_FACTS,
) -> DataFrame:
    """Parse incoming replies and upsert them into ``facts`` by review, writing invalid ones to ``quarantine``."""
    output = JobOutput(spark, output_dir)
    fact_table = FactTable(
        spark, output.path("facts"), output.path("quarantine"), "review_id", schema
    )
    replies = stream_table(
        spark, data_dir, "extraction_replies", "review_id", "attempt", "reply"
    )
    for_each_batch(replies, output, fact_table.merge)
    return fact_table.read()


def stream_route_dispatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_minutes: float = 10,
) -> DataFrame:
    """Join questions with router replies, falling back to the default route on timeout."""
    routes = read_routes(spark, data_dir)
    questions = stream_table(
        spark, data_dir, "tutor_questions", "question_id", "question", "asked_at"
    )
    replies = stream_table(
        spark,
        data_dir,
        "router_replies",
        "question_id",
        "attempt",
        "reply",
        "received_at",
    )
    timeout = timedelta(minutes=timeout_minutes)
    return stream_decisions(
        questions, replies, routes, timeout, JobOutput(spark, output_dir)
    )


def stream_index_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Apply a stream of review inserts, updates and deletes to the stored review index."""
    output = JobOutput(spark, output_dir)
    index = review_index(spark, data_dir, output, embedder)
    edits = stream_table(spark, data_dir, "review_edits", *EDIT_COLUMNS)
    for_each_batch(
        edits.withColumnRenamed("review", "page_content"), output, index.refresh
    )
    return index.vectors().frame.select(*REFRESHED_COLUMNS)


def stream_question_answering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    k: int = DEFAULT_K,
    target_recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Answer incoming shopper queries using approximate nearest neighbor search over a review index built once."""
    output = JobOutput(spark, output_dir)
    index_path = output.path_for_source("cell_index", data_dir)
    index = CellIndex.load(spark, index_path, ["review_id"], SERVICE_DIMENSION)
    if index is None:
        vectors = review_vectors(spark, data_dir)
        texts = read_review_texts(spark, data_dir).dropna(subset=["page_content"])
        vectors_with_text = vectors.with_frame(
            checkpoint(vectors.frame.join(texts, "review_id"))
        )
        index = CellIndex.build(
            vectors_with_text, index_path, max_k=k, carry=["page_content"]
        )
    searcher = ApproximateSearch(index, k, target_recall)
    answer_table = output.table("answers", key=["search_id"])

    def answer_batch(batch: DataFrame) -> None:
        hits = searcher.join(
            Vectors(batch, ["search_id"], SERVICE_DIMENSION), carry=["page_content"]
        )
        answers = answer_from_context(
            assemble_context(batch, hits, ["search_id"], ["review_id"]), model
        ).select(
            "search_id",
            F.size("sources").alias("n_sources"),
            F.col("sources.review_id").alias("source_review_ids"),
            "answer",
            CALL_ERROR,
        )
        store_replies(answers, answer_table, add=True)

    searches = stream_table(
        spark, data_dir, "shopper_searches", "search_id", "question", "embedding"
    )
    for_each_batch(searches, output, answer_batch)
    return answer_table.read().drop(CALL_ERROR)


def _read_message_stream(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return stream_table(
        spark, data_dir, "chat_messages", *MESSAGE_COLUMNS, *extra_columns
    )
