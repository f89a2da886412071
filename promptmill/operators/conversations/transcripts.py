"""Build exchanges and transcripts from a log of chat messages.

A message has ``conv_id``, ``turn``, ``role`` and ``text``, and may be delivered more than once. An
exchange is a ``user`` message and the ``assistant`` message of the next turn, both with non-null
text. Only exchanges are stored in conversation memory.

Conversations are partitioned into segments of consecutive turns, so that long conversations are
distributed across tasks instead of causing skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from promptmill.functions.columns import require_columns
from promptmill.functions.text import concat_ordered
from promptmill.operators.conversations.retention import AI_LABEL, HUMAN_LABEL
from promptmill.operators.hot_keys import first_per_key

MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")
SEGMENT_KEYS = ["conv_id", "segment"]
SEGMENT_TURNS = 1024


def segment_window() -> WindowSpec:
    """Return a window partitioned by conversation and segment, ordered by turn."""
    return Window.partitionBy(SEGMENT_KEYS).orderBy("turn")


def build_transcript_rows(messages: DataFrame, *carry: str) -> DataFrame:
    """Deduplicate messages and partition them by conversation and ``segment`` in a single shuffle.

    A message in an exchange has its labelled text in ``entry``, and the user message also has the ``reply``.
    ``carry`` names additional columns to keep, which must be identical across duplicate rows.
    """
    require_columns(messages, MESSAGE_COLUMNS)
    turn, text = F.col("turn"), F.col("text")
    # Assign each reply to the previous turn's segment, so that an exchange never spans two segments.
    opening_turn = F.when(F.col("role") == "assistant", turn - 1).otherwise(turn)
    deduplicated = (
        messages.filter(F.col("conv_id").isNotNull())
        .groupBy(
            "conv_id",
            F.coalesce(F.floor(opening_turn / SEGMENT_TURNS), F.lit(0)).alias(
                "segment"
            ),
        )
        .agg(F.collect_set(F.struct(turn, "role", text, *carry)).alias("messages"))
        .select(*SEGMENT_KEYS, F.inline("messages"))
    )
    user_turn = F.when((F.col("role") == "user") & text.isNotNull(), turn)
    answered_turn = F.when((F.col("role") == "assistant") & text.isNotNull(), turn - 1)
    starts_exchange = user_turn == F.lead(answered_turn).over(segment_window())
    ends_exchange = answered_turn == F.lag(user_turn).over(segment_window())
    return deduplicated.select(
        "*",
        F.concat(
            F.when(starts_exchange, HUMAN_LABEL).when(ends_exchange, AI_LABEL), text
        ).alias("entry"),
        F.when(starts_exchange, F.lead(text).over(segment_window())).alias("reply"),
    )


def transcript_pages(messages: DataFrame) -> DataFrame:
    """Return full transcripts in pages of bounded length, for conversations too long for a single value.

    The result has one row per ``conv_id`` and non-empty page, with ``first_turn``, ``n_exchanges`` and ``history``.
    """
    entries = build_transcript_rows(messages).filter(F.col("entry").isNotNull())
    pages = entries.groupBy(SEGMENT_KEYS).agg(
        F.min("turn").alias("first_turn"), *segment_aggregates()
    )
    return pages.drop("segment")


def segment_aggregates() -> list[Column]:
    """Return aggregate expressions for a segment's ``n_exchanges`` and ``history`` (null if it has no entries)."""
    return [
        F.count("reply").alias("n_exchanges"),
        concat_ordered("entry", "turn", "\n").alias("history"),
    ]


def buffer_memory(messages: DataFrame) -> DataFrame:
    """Return each conversation's full ``history`` and its ``n_exchanges``.

    Separate columns hold ``system_text`` (from the first system message), ``last_turn`` and
    ``pending_input`` (the last message, if it is from the user). Pages are built in parallel and only
    concatenated at the end; use ``transcript_pages`` for transcripts over Spark's 2 GB limit per value.
    """
    pages = (
        build_transcript_rows(messages)
        .groupBy(SEGMENT_KEYS)
        .agg(
            *segment_aggregates(),
            F.min(F.when(F.col("role") == "system", F.struct("turn", "text"))).alias(
                "system"
            ),
            F.max(
                F.struct(
                    "turn",
                    F.when(F.col("role") == "user", F.col("text")).alias("pending"),
                )
            ).alias("last"),
        )
    )
    return pages.groupBy("conv_id").agg(
        F.sum("n_exchanges").alias("n_exchanges"),
        F.coalesce(concat_ordered("history", "segment", "\n"), F.lit("")).alias(
            "history"
        ),
        F.min("system")["text"].alias("system_text"),
        F.max("last")["pending"].alias("pending_input"),
        F.max("last")["turn"].alias("last_turn"),
    )


def get_pending_inputs(messages: DataFrame) -> DataFrame:
    """Return the ``turn`` and ``input`` of each conversation that ends with a user message with non-null text."""
    last_messages = first_per_key(messages, ["conv_id"], [F.desc("turn")])
    unanswered = last_messages.filter(
        (F.col("role") == "user") & F.col("text").isNotNull()
    )
    return unanswered.select("conv_id", "turn", F.col("text").alias("input"))
