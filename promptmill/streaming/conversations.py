"""Streaming conversation memory and chat replies, applying the batch operators to each micro-batch's ready rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.text import concat_ordered
from promptmill.models.chat import ChatModel
from promptmill.operators.conversations.replay import queued_steps, stored_steps
from promptmill.operators.conversations.resuming import MEMORY_COLUMNS, carry_on
from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.operators.conversations.tails import (
    format_history,
    get_tails_after,
    sum_entry_tokens,
)
from promptmill.operators.conversations.transcripts import (
    SEGMENT_KEYS,
    segment_aggregates,
    build_transcript_rows,
)
from promptmill.operators.generation.inference import CALL_ERROR, store_replies
from promptmill.sources.storage import checkpoint
from promptmill.sources.stored import JobOutput, StoredTable
from promptmill.streaming.ordering import apply_in_order


def stream_memory(
    messages: DataFrame, policy: MemoryPolicy, output: JobOutput
) -> DataFrame:
    """Upsert a conversation's ``history`` into ``memories`` after each completed exchange, and return that table.

    The window and token policies operate on segments, as in batch mode; the token policy also adds ``n_tokens``.
    Other policies add ``summary`` and process each conversation sequentially.
    """
    if policy.budget is not None and not policy.summarizer:
        token_cols = (
            {"n_tokens": sum_entry_tokens("kept")} if policy.counts_tokens else {}
        )
        return _stream_tails(
            messages, policy, output, history=format_history("kept"), **token_cols
        )
    table = output.table("memories", key=["conv_id", "turn"])

    def process_batch(df: DataFrame, state: DataFrame | None) -> DataFrame:
        new_entries = build_transcript_rows(df.filter("turn >= next_position - 1"))
        results = carry_on(
            _unpack_memories(state),
            stored_steps(new_entries, "after"),
            policy,
            ["history"],
        )
        return _store_results_and_state(
            results.withColumn("position", F.col("position") + 1), "turn", table
        )

    apply_in_order(messages, "turn", output, process_batch)
    return table.read().drop(CALL_ERROR)


def stream_memory_with_reset(
    messages: DataFrame, k: int, idle_timeout: timedelta, output: JobOutput
) -> DataFrame:
    """Like ``stream_memory`` with a window of ``k``, but reset the history after an idle period.

    An exchange that starts more than ``idle_timeout`` after the previous one ended is marked ``was_reset``.
    Idle time is measured in event time (``sent_at``), never processing time.
    """

    def get_reset_index(entry: Column, index: Column) -> Column:
        idle_micros = F.unix_micros(entry["sent_at"]) - F.unix_micros(
            F.get("kept", index - 1)["sent_at"]
        )
        return F.when(
            (index % 2 == 0)
            & (idle_micros > idle_timeout // timedelta(microseconds=1)),
            index,
        )

    size = F.size("kept")
    last_reset = F.array_max(F.transform("kept", get_reset_index))
    retained_entries = F.slice(
        "kept.entry", F.greatest(last_reset, size - 2 * k, F.lit(0)) + 1, size
    )
    output_cols = {
        "was_reset": last_reset.eqNullSafe(size - 2),
        "history": F.array_join(retained_entries, "\n"),
    }
    return _stream_tails(
        messages, MemoryPolicy.window(max(k, 2)), output, "sent_at", **output_cols
    )


def stream_transcripts(messages: DataFrame, output: JobOutput) -> DataFrame:
    """Incrementally update each conversation's full transcript and return ``read_current_transcripts(output)``.

    Each micro-batch only appends segments of bounded length, without reading or rewriting earlier ones.
    """
    table = output.table("transcripts", key=["conv_id", "turn"])

    def process_batch(df: DataFrame, _state: DataFrame | None) -> DataFrame:
        entries = build_transcript_rows(df.filter("turn >= next_position - 1")).dropna(
            subset=["entry"]
        )
        segments = entries.groupBy(SEGMENT_KEYS).agg(
            F.max("turn").alias("turn"), *segment_aggregates()
        )
        return _compute_retention_state(table.add(segments.drop("segment")), "turn")

    apply_in_order(messages, "turn", output, process_batch)
    return read_current_transcripts(output)


def read_current_transcripts(output: JobOutput) -> DataFrame:
    """Return one row per stored conversation, with its ``history`` up to the ``turn`` of its last exchange."""
    segments = output.table("transcripts").read().groupBy("conv_id")
    return segments.agg(
        F.max("turn").alias("turn"),
        concat_ordered("history", "turn", "\n").alias("history"),
    )


def stream_replies(
    inputs: DataFrame,
    model: ChatModel,
    policy: MemoryPolicy,
    output: JobOutput,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Answer each ``input`` once all earlier ``seq`` values in its conversation arrive, and return ``exchanges``.

    ``initial_state`` holds each conversation's starting memory, as produced by ``final_memories`` under any policy.
    """
    table = output.table("exchanges", key=["conv_id", "seq"])

    def process_batch(df: DataFrame, state: DataFrame | None) -> DataFrame:
        pending = checkpoint(df.filter("seq >= next_position").distinct())
        memories = _unpack_memories(state)
        if initial_state is not None:
            initial = initial_state.select(MEMORY_COLUMNS).join(
                pending.filter("seq = 0"), "conv_id", "left_semi"
            )
            memories = initial if memories is None else memories.unionByName(initial)
        results = carry_on(
            memories,
            queued_steps(pending),
            policy,
            ["input", "history", "reply"],
            model,
        )
        return _store_results_and_state(results, "seq", table)

    apply_in_order(
        inputs.select("conv_id", "seq", "input"), "seq", output, process_batch
    )
    return table.read().drop(CALL_ERROR)


def _stream_tails(
    messages: DataFrame,
    policy: MemoryPolicy,
    output: JobOutput,
    *extra_cols: str,
    **output_cols: Column
) -> DataFrame:
    """Compute ``output_cols`` over the conversation tail after each exchange and upsert them into ``memories``.

    No memory state is saved: the previous tail's messages are replayed to seed the next windows.
    """
    table = output.table("memories", key=["conv_id", "turn"])
    is_new_reply = (
        (F.col("role") == "assistant")
        & F.col("entry").isNotNull()
        & (F.col("turn") >= F.col("next_position"))
    )
    # A tail can start with a reply, which needs the preceding turn to form a transcript entry.
    output_cols["keep_from"] = F.coalesce(F.array_min("kept.turn") - 1, "turn")

    def process_batch(df: DataFrame, _state: DataFrame | None) -> DataFrame:
        tails = get_tails_after(
            build_transcript_rows(df, "next_position", *extra_cols),
            policy,
            is_new_reply,
            extra_cols,
        )
        memories = tails.select(
            "conv_id", "turn", *(expr.alias(name) for name, expr in output_cols.items())
        )
        return _compute_retention_state(table.add(memories), "keep_from")

    apply_in_order(messages, "turn", output, process_batch)
    return table.read().drop("keep_from")


def _compute_retention_state(results: DataFrame, position_col: str) -> DataFrame:
    null_state = F.lit(None).cast("boolean").alias("saved")
    return results.groupBy("conv_id").agg(
        F.max(position_col).alias("keep_from"), null_state
    )


def _unpack_memories(state: DataFrame | None) -> DataFrame | None:
    return None if state is None else state.select("conv_id", "saved.*")


def _store_results_and_state(
    results: DataFrame, position_col: str, table: StoredTable
) -> DataFrame:
    """Write the ``carry_on`` results to ``table`` and return each conversation's updated state.

    The results are checkpointed first so that the model calls run only once.
    """
    results = checkpoint(results).withColumnRenamed("position", position_col)
    store_replies(results.dropna(subset=[position_col]).drop("kept"), table, add=True)
    memory = F.when(F.col(position_col).isNull(), F.struct("summary", "kept"))
    return results.groupBy("conv_id").agg(
        F.max(position_col).alias("keep_from"), F.first(memory, True).alias("saved")
    )
