"""Compute the entries retained by a bounded policy, using window functions over segments.

Each entry has a weight: 1, or its token count. An entry is retained if its weight plus that of all
later entries is within the budget. Only each segment's total weight and retained tail therefore
need to be shuffled by conversation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.operators.conversations.transcripts import SEGMENT_KEYS, segment_window

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def get_final_tails(rows: DataFrame, policy: MemoryPolicy) -> DataFrame:
    """Aggregate ``build_transcript_rows`` output to each conversation's final ``kept`` and total ``n_entries``."""
    later_segments_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("segment"))
        .rowsBetween(*_PRECEDING_FRAME)
    )
    remaining_budget = policy.budget - F.zeroifnull(
        F.sum("weight").over(later_segments_window)
    )
    segments = _aggregate_segment_tails(
        _with_weights(rows, policy), policy.budget
    ).withColumn("room", remaining_budget)
    retained = F.filter(
        "tail", lambda item: F.col("weight") - item["start"] <= F.col("room")
    )
    return segments.groupBy("conv_id").agg(
        F.sort_array(
            F.flatten(F.collect_list(F.when(F.col("room") > 0, retained)))
        ).alias("kept"),
        F.sum("n_entries").alias("n_entries"),
    )


def get_tails_before(
    rows: DataFrame, policy: MemoryPolicy, condition: Column
) -> DataFrame:
    """Filter ``build_transcript_rows`` output by ``condition`` and add the entries ``kept`` just before each row."""
    weighted = _with_weights(rows, policy, count_tokens=True)
    return _get_tails_up_to(
        weighted, policy.budget, condition, F.col("turn") - 1, F.col("start")
    ).select(*rows.columns, "kept")


def get_tails_after(
    rows: DataFrame,
    policy: MemoryPolicy,
    condition: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``get_tails_before``, but after adding the current row's entry.

    Entries also include ``extra_cols``, and their tokens are counted only if the policy requires it.
    """
    weighted = _with_weights(rows, policy, extra_cols)
    end = F.col("start") + F.col("weight")
    return _get_tails_up_to(
        weighted, policy.budget, condition, F.col("turn"), end
    ).select(*rows.columns, "kept")


def filter_recent_exchanges(rows: DataFrame, policy: MemoryPolicy) -> DataFrame:
    """Filter ``build_transcript_rows`` output to exchanges that yield the same final memory as a full replay.

    Each segment keeps the exchanges that overlap its tail, plus the boundary exchange that exceeds the budget.
    """
    if policy.budget is None or policy.summarizer:
        return rows
    after_reply_window = (
        Window.partitionBy(SEGMENT_KEYS)
        .orderBy(F.desc("turn"))
        .rowsBetween(Window.unboundedPreceding, -2)
    )
    weighted = _with_weights(rows, policy).withColumn(
        "later", F.zeroifnull(F.sum("weight").over(after_reply_window))
    )
    return weighted.filter(
        F.col("reply").isNotNull() & (F.col("later") <= policy.budget)
    ).select(rows.columns)


def format_history(entries_col: str) -> Column:
    """Concatenate the retained entries, one per line."""
    return F.array_join(F.col(entries_col)["entry"], "\n")


def sum_entry_tokens(entries_col: str) -> Column:
    """Sum the token counts of the retained entries."""
    return F.aggregate(
        entries_col, F.lit(0), lambda total, item: total + item["n_tokens"]
    )


def _get_tails_up_to(
    weighted: DataFrame, budget: int, condition: Column, last_turn: Column, end: Column
) -> DataFrame:
    lookback_window = (
        Window.partitionBy(SEGMENT_KEYS).orderBy("start").rangeBetween(-budget, 0)
    )
    local_tails = weighted.withColumn(
        "own", F.collect_list("item").over(lookback_window)
    ).filter(condition)
    joined = local_tails.join(
        _get_carryover_entries(_aggregate_segment_tails(weighted, budget), budget),
        SEGMENT_KEYS,
        "left",
    )
    retained = F.filter(
        F.concat(F.coalesce("inherited", F.array()), "own"),
        lambda item: (item["turn"] <= last_turn) & (item["start"] >= end - budget),
    )
    return joined.withColumn("kept", retained)


def _with_weights(
    rows: DataFrame,
    policy: MemoryPolicy,
    extra_cols: Sequence[str] = (),
    count_tokens: bool = False,
) -> DataFrame:
    """Add each row's ``weight``, ``start`` offset (total weight of prior rows in its segment) and ``item`` struct."""
    n_tokens = (
        policy.tokenizer.count(F.col("entry"))
        if count_tokens or policy.counts_tokens
        else F.lit(0)
    )
    with_tokens = rows.withColumn("n_tokens", n_tokens)
    weight = (
        F.zeroifnull("n_tokens")
        if policy.counts_tokens
        else F.col("entry").isNotNull().cast("int")
    )
    start = F.zeroifnull(
        F.sum("weight").over(segment_window().rowsBetween(*_PRECEDING_FRAME))
    )
    item = F.when(
        F.col("entry").isNotNull(),
        F.struct("turn", "start", "n_tokens", "entry", *extra_cols),
    )
    return (
        with_tokens.withColumn("weight", weight)
        .withColumn("start", start)
        .withColumn("item", item)
    )


def _aggregate_segment_tails(weighted: DataFrame, budget: int) -> DataFrame:
    suffix_weight = F.sum("weight").over(Window.partitionBy(SEGMENT_KEYS)) - F.col(
        "start"
    )
    tail = F.collect_list(F.when(F.col("to_end") <= budget, F.col("item")))
    return (
        weighted.withColumn("to_end", suffix_weight)
        .groupBy(SEGMENT_KEYS)
        .agg(
            F.sum("weight").alias("weight"),
            F.count("entry").alias("n_entries"),
            F.when(F.size(tail) > 0, F.sort_array(tail)).alias("tail"),
        )
    )


def _get_carryover_entries(segments: DataFrame, budget: int) -> DataFrame:
    """Return the earlier entries that each segment may still retain, with offsets relative to that segment."""
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    lookback_window = (
        Window.partitionBy("conv_id").orderBy("end").rangeBetween(-budget, 0)
    )
    segment_start = F.col("end") - F.col("weight")
    return (
        segments.withColumn(
            "end", F.sum("weight").over(conv_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
        .withColumn(
            "passed_on",
            F.flatten(
                F.collect_list(_shift_offsets("tail", segment_start)).over(
                    lookback_window
                )
            ),
        )
        .withColumn("received", F.lag("passed_on").over(conv_window))
        .filter(F.size("received") > 0)
        .select(
            *SEGMENT_KEYS, _shift_offsets("received", -segment_start).alias("inherited")
        )
    )


def _shift_offsets(entries_col: str, delta: Column) -> Column:
    return F.transform(
        entries_col, lambda item: item.withField("start", item["start"] + delta)
    )
