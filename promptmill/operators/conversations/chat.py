"""Generate replies to conversation inputs and append exchanges to the message log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.text import concat_ordered
from promptmill.models.chat import ChatModel
from promptmill.operators.conversations.replay import queued_steps, replay, stored_steps
from promptmill.operators.conversations.retention import CHAT_PROMPT, MemoryPolicy
from promptmill.operators.conversations.tails import filter_recent_exchanges
from promptmill.operators.conversations.transcripts import (
    get_pending_inputs,
    transcript_pages,
    build_transcript_rows,
)
from promptmill.operators.generation.inference import CALL_ERROR, generate_from_template
from promptmill.operators.hot_keys import (
    skew_safe_join,
    salted_join,
    repartition_for_compute,
    add_prefix_sums,
)
from promptmill.sources.storage import checkpoint

_SEQS_PER_BLOCK = 4096


def run_conversations(
    inputs: DataFrame,
    model: ChatModel,
    policy: MemoryPolicy,
    messages: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Generate a ``reply`` to each ``input`` in ``seq`` order, adding each exchange to its conversation's memory.

    Memory is initialized from the exchanges in ``messages``. A null input keeps its row and leaves memory unchanged.
    ``extra_cols`` may include ``history``, ``summary``, ``prompt_tokens``, ``history_after`` and ``summary_after``.
    """
    steps = queued_steps(inputs.select("conv_id", "seq", "input").distinct())
    if messages is not None:
        history_steps = stored_steps(
            filter_recent_exchanges(build_transcript_rows(messages), policy)
        )
        # A semi-join would be pushed below the segmentation and shuffle each conversation into a single partition.
        steps = steps.unionByName(
            history_steps.join(inputs.select("conv_id").distinct(), "conv_id")
        )
    replies = replay(steps, policy, ["input", "reply", *extra_cols, CALL_ERROR], model)
    return replies.withColumnRenamed("position", "seq")


def answer_pending(messages: DataFrame, model: ChatModel) -> DataFrame:
    """Generate a ``reply`` and its ``turn`` for each conversation that ends with a user message."""
    pending = checkpoint(get_pending_inputs(messages))
    flagged = skew_safe_join(
        messages,
        pending.select("conv_id", F.lit(True).alias("_pending")),
        ["conv_id"],
        ["turn"],
    )
    pages = pending.join(
        transcript_pages(flagged.filter("_pending")), "conv_id", "left"
    )
    history = F.coalesce(concat_ordered("history", "first_turn", "\n"), F.lit(""))
    keys = ["conv_id", "turn"]
    prompt_inputs = (
        repartition_for_compute(pages, keys)
        .groupBy(*keys, "input")
        .agg(history.alias("history"))
    )
    replies = generate_from_template(prompt_inputs, CHAT_PROMPT, model, "reply")
    return replies.select(
        "conv_id", (F.col("turn") + 1).alias("turn"), "reply", CALL_ERROR
    )


def merge_late_messages(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Merge late-arriving log messages into ``stored``, preserving the turn numbers in ``late``.

    ``appended`` messages are shifted after them, starting at the conversation's first exchange with a ``seq``.
    A reply appended directly to the log is overwritten if ``late`` contains the same turn.
    """
    log_ends = late.groupBy("conv_id").agg((F.max("turn") + 1).alias("log_end"))
    first_pairs = (
        stored.dropna(subset=["seq"])
        .groupBy("conv_id")
        .agg(F.min("turn").alias("first_pair"))
    )
    conflicts = log_ends.join(first_pairs, "conv_id").filter("log_end > first_pair")
    shift = F.when(
        F.col("appended") & (F.col("turn") >= F.col("first_pair")),
        F.col("log_end") - F.col("first_pair"),
    )
    shifted = skew_safe_join(stored, conflicts, ["conv_id"], ["turn"]).withColumn(
        "turn", F.col("turn") + F.zeroifnull(shift)
    )
    return (
        shifted.select(stored.columns)
        .join(late, ["conv_id", "turn"], "left_anti")
        .unionByName(late)
    )


class AppendResult(NamedTuple):
    """The ``messages`` to add to a log, and the ``rejected`` exchanges with their ``reason``."""

    messages: DataFrame
    rejected: DataFrame


def append_exchanges(messages: DataFrame, exchanges: DataFrame) -> AppendResult:
    """Convert ``input`` and ``output`` pairs, in ``seq`` order, into the next turns of their conversations.

    A pair is rejected if its conversation still awaits a reply or if either text is null. New
    messages keep their ``seq``; pairs whose ``seq`` is already in ``messages`` are skipped.
    """
    pairs = exchanges.select("conv_id", "seq", "input", "output").distinct()
    if "seq" in messages.columns:
        pairs = pairs.join(messages, ["conv_id", "seq"], "left_anti")
    is_user = F.col("role").eqNullSafe("user")
    conv_states = messages.groupBy("conv_id").agg(
        (F.max("turn") + 1).alias("next_turn"),
        F.max_by(is_user, "turn").alias("awaits_reply"),
    )
    reason = (
        F.when(F.col("awaits_reply"), "awaits_reply")
        .when(F.col("input").isNull(), "null_input")
        .when(F.col("output").isNull(), "null_output")
    )
    with_block = pairs.withColumn("block", F.floor(F.col("seq") / _SEQS_PER_BLOCK))
    validated = checkpoint(
        salted_join(with_block, conv_states, ["conv_id"], F.col("block")).withColumn(
            "reason", reason
        )
    )

    accepted = add_prefix_sums(
        validated.filter(F.col("reason").isNull()),
        ["conv_id"],
        "block",
        ["seq"],
        used=F.lit(2),
    )
    turn = F.zeroifnull("next_turn") + F.col("used")
    message_pair = F.array(
        F.struct(
            turn.alias("turn"),
            F.lit("user").alias("role"),
            F.col("input").alias("text"),
        ),
        F.struct(
            (turn + 1).alias("turn"),
            F.lit("assistant").alias("role"),
            F.col("output").alias("text"),
        ),
    )
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        *pairs.columns, "reason"
    )
    return AppendResult(
        accepted.select("conv_id", F.inline(message_pair), "seq"), rejected
    )
