"""Batch jobs that compute the memory of stored conversations under each memory policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.models.chat import ChatModel
from promptmill.models.offline import DIGEST_MODEL
from promptmill.models.tokenizers import (
    WORD_TOKENIZER,
    Tokenizer,
    installed_subword_tokenizer,
)
from promptmill.operators.conversations import memory, transcripts
from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.operators.conversations.validation import (
    check_conversations,
    label_messages,
)
from promptmill.operators.generation.inference import store_replies
from promptmill.sources.storage import checkpoint
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table

__all__ = [
    "buffer_memory",
    "transcript_pages",
    "window_memory",
    "token_memory",
    "token_memory_subwords",
    "summary_memory",
    "summary_memory_once",
    "history_at_turn_buffer",
    "history_at_turn_window",
    "history_at_turn_tokens",
    "history_at_turn_summary",
    "memory_policy_cost",
    "validate_conversations",
]

WINDOW_EXCHANGES = 2
TOKEN_BUDGET = 50
SUMMARY_TAIL_TOKENS = 25


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat message log without its timestamps."""
    return read_table(spark, data_dir, "chat_messages", *transcripts.MESSAGE_COLUMNS)


def buffer_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's full transcript, with the system prompt and pending input in separate columns."""
    return transcripts.buffer_memory(read_messages(spark, data_dir)).drop("last_turn")


def transcript_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each conversation's full transcript so that row size does not grow with conversation length."""
    return transcripts.transcript_pages(read_messages(spark, data_dir))


def window_memory(
    spark: SparkSession, data_dir: str, *, sizes: tuple[int, ...] = (1, 2)
) -> DataFrame:
    """Return each conversation's latest exchanges for each window size in ``sizes``."""
    return memory.window_memory(read_messages(spark, data_dir), *sizes)


def token_memory(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return each conversation's latest messages that fit within ``max_tokens``."""
    return memory.token_memory(read_messages(spark, data_dir), max_tokens, tokenizer)


def token_memory_subwords(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: Tokenizer | None = None,
    max_tokens: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return each conversation's latest messages that fit within ``max_tokens``, using a subword tokenizer."""
    tokenizer = tokenizer or installed_subword_tokenizer()
    return token_memory(
        spark, data_dir, tokenizer=tokenizer, max_tokens=max_tokens
    ).drop("n_evicted")


def summary_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = SUMMARY_TAIL_TOKENS,
) -> DataFrame:
    """Keep each conversation's latest messages and summarize older ones incrementally, one exchange at a time."""
    memories = memory.summary_memory(
        read_messages(spark, data_dir), max_tokens, model, tokenizer
    )
    return store_replies(memories, JobOutput(spark, output_dir).table("memories"))


def summary_memory_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = SUMMARY_TAIL_TOKENS,
) -> DataFrame:
    """Keep each conversation's latest messages and summarize older ones in a single model call to reduce cost."""
    memories = memory.summary_memory(
        read_messages(spark, data_dir), max_tokens, model, tokenizer, "once"
    )
    return store_replies(memories, JobOutput(spark, output_dir).table("memories"))


def history_at_turn_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full transcript preceding each user turn."""
    return memory.history_at_turn(read_messages(spark, data_dir), MemoryPolicy.buffer())


def history_at_turn_window(
    spark: SparkSession, data_dir: str, *, k: int = WINDOW_EXCHANGES
) -> DataFrame:
    """Return the last ``k`` exchanges preceding each user turn."""
    return memory.history_at_turn(
        read_messages(spark, data_dir), MemoryPolicy.window(k)
    ).drop("n_tokens")


def history_at_turn_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return the token-limited history preceding each user turn."""
    return memory.history_at_turn(
        read_messages(spark, data_dir), MemoryPolicy.tokens(max_tokens, tokenizer)
    )


def history_at_turn_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    max_tokens: int = SUMMARY_TAIL_TOKENS,
) -> DataFrame:
    """Return the running summary and latest messages preceding each user turn."""
    policy = MemoryPolicy.summary(max_tokens, model, tokenizer)
    histories = memory.history_at_turn(read_messages(spark, data_dir), policy)
    return store_replies(histories, JobOutput(spark, output_dir).table("histories"))


def memory_policy_cost(
    spark: SparkSession, data_dir: str, *, tokenizer: Tokenizer = WORD_TOKENIZER
) -> DataFrame:
    """Aggregate history token counts by exchange number for the buffer, window and token policies."""
    policies = {
        "buffer": MemoryPolicy.buffer(),
        "window": MemoryPolicy.window(WINDOW_EXCHANGES),
        "tokens": MemoryPolicy.tokens(TOKEN_BUDGET),
    }
    costs = memory.compute_history_costs(
        read_messages(spark, data_dir), policies, tokenizer
    )
    return costs.groupBy("policy", "exchange_no").agg(
        F.count("*").alias("n_conversations"),
        F.sum("n_tokens").alias("total_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


def validate_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each conversation's first validation error and split messages into ``valid`` and ``broken`` tables."""
    messages = read_table(spark, data_dir, "chat_messages")
    output = JobOutput(spark, output_dir)
    validation_results = output.table("verdicts").replace(check_conversations(messages))
    labeled_messages = checkpoint(label_messages(messages, validation_results))
    output.table("valid").replace(
        labeled_messages.filter(F.col("problem").isNull()).select(messages.columns)
    )
    output.table("broken").replace(
        labeled_messages.filter(F.col("problem").isNotNull())
    )
    return validation_results
