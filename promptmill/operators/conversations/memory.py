"""Compute the memory of each conversation in a message log, at its end or before each user turn."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.text import concat_ordered
from promptmill.models.chat import ChatModel
from promptmill.models.tokenizers import WORD_TOKENIZER, Tokenizer
from promptmill.operators.conversations.replay import (
    closing_steps,
    replay,
    stored_steps,
)
from promptmill.operators.conversations.retention import (
    UPDATE_SUMMARY_PROMPT,
    SUMMARY_LABEL,
    MemoryPolicy,
)
from promptmill.operators.conversations.tails import (
    get_final_tails,
    format_history,
    get_tails_before,
    sum_entry_tokens,
)
from promptmill.operators.conversations.transcripts import (
    SEGMENT_KEYS,
    segment_aggregates,
    transcript_pages,
    build_transcript_rows,
    segment_window,
)
from promptmill.operators.generation.inference import CALL_ERROR, generate_from_template
from promptmill.operators.hot_keys import repartition_for_compute, add_prefix_sums

_MIN_BLOCK_ENTRIES = 512


def window_memory(messages: DataFrame, *sizes: int) -> DataFrame:
    """Return the ``history`` and ``n_exchanges`` of the last ``k`` exchanges, per conversation and size ``k``."""
    largest_policy = max(
        (MemoryPolicy.window(k) for k in sizes), key=lambda policy: policy.budget
    )
    tails = get_final_tails(build_transcript_rows(messages), largest_policy).withColumn(
        "k", F.explode(F.lit(sorted(set(sizes))))
    )
    n_retained = F.least(F.size("kept"), 2 * F.col("k"))
    return tails.withColumn(
        "kept", F.slice("kept", F.size("kept") - n_retained + 1, n_retained)
    ).select(
        "conv_id",
        "k",
        (F.size("kept") / 2).cast("int").alias("n_exchanges"),
        format_history("kept").alias("history"),
    )


def token_memory(
    messages: DataFrame, max_tokens: int, tokenizer: Tokenizer = WORD_TOKENIZER
) -> DataFrame:
    """Return each conversation's ``history``, limited to the latest whole entries that fit in ``max_tokens``.

    ``n_kept`` and ``n_tokens`` count the retained entries and their tokens; ``n_evicted`` counts the older entries.
    """
    return get_final_tails(
        build_transcript_rows(messages), MemoryPolicy.tokens(max_tokens, tokenizer)
    ).select(
        "conv_id",
        format_history("kept").alias("history"),
        F.size("kept").alias("n_kept"),
        sum_entry_tokens("kept").alias("n_tokens"),
        (F.col("n_entries") - F.size("kept")).alias("n_evicted"),
    )


def summary_memory(
    messages: DataFrame,
    max_tokens: int,
    model: ChatModel,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    mode: Literal["incremental", "once"] = "incremental",
) -> DataFrame:
    """Return each conversation's ``summary`` of what ``token_memory`` evicts, and the ``history`` prefixed with it.

    ``incremental`` updates the summary after every exchange that causes an eviction, as a live chat does,
    and counts the updates in ``n_calls``. ``once`` summarizes all evicted entries in a single call, whose
    prompt is concatenated from pages built in parallel. Both modes retain the same entries.
    """
    policy = MemoryPolicy.summary(max_tokens, model, tokenizer)
    if mode == "once":
        return _summarize_once(messages, policy)
    if mode != "incremental":
        raise ValueError(f"Unknown mode {mode!r}")
    output_cols = ["summary", "history", "n_summary_calls", CALL_ERROR]
    memories = replay(
        stored_steps(build_transcript_rows(messages)).unionByName(
            closing_steps(messages)
        ),
        policy,
        output_cols,
    )
    return memories.drop("position").withColumnRenamed("n_summary_calls", "n_calls")


def history_at_turn(messages: DataFrame, policy: MemoryPolicy) -> DataFrame:
    """Return the ``history`` retained by ``policy`` just before each user turn, answered or not.

    The buffer policy adds ``n_exchanges``, the summary policy adds ``summary``, and the others add ``n_tokens``.
    """
    rows = build_transcript_rows(messages)
    if policy.summarizer:
        snapshots = replay(
            stored_steps(rows, "before"), policy, ["summary", "history", CALL_ERROR]
        )
        return snapshots.withColumnRenamed("position", "turn")
    if policy.budget is None:
        return _build_prior_transcripts(rows)
    return get_tails_before(rows, policy, F.col("role") == "user").select(
        "conv_id",
        "turn",
        format_history("kept").alias("history"),
        sum_entry_tokens("kept").alias("n_tokens"),
    )


def compute_history_costs(
    messages: DataFrame,
    policies: Mapping[str, MemoryPolicy],
    tokenizer: Tokenizer = WORD_TOKENIZER,
) -> DataFrame:
    """Compute the ``n_tokens`` of history sent for each named ``policy`` and exchange (1-based ``exchange_no``).

    Only running totals are needed, not the texts. Entries are partitioned into blocks, and those near the
    end of a block are replicated into the next one, so that every lookback stays within its block.
    """
    if any(policy.summarizer for policy in policies.values()):
        raise ValueError(
            "A summary's length depends on its model; measure history_at_turn instead"
        )
    entries = build_transcript_rows(messages).filter(F.col("entry").isNotNull())
    increments = {
        "entries_before": F.lit(1),
        "tokens_before": tokenizer.count(F.col("entry")),
    }
    totals = add_prefix_sums(
        entries, ["conv_id"], "segment", ["turn"], **increments
    ).select("conv_id", *increments)

    # Every entry has at least one token, so a policy looks back at most `budget` entries.
    max_lookback = max(policy.budget or 0 for policy in policies.values())
    entry_index = F.col("entries_before")
    block_size = max(_MIN_BLOCK_ENTRIES, 8 * max_lookback)
    source_block = F.floor(entry_index / block_size)
    blocks = totals.withColumn(
        "block",
        F.explode(
            F.sequence(source_block, F.floor((entry_index + max_lookback) / block_size))
        ),
    )
    costs = [
        F.struct(
            F.lit(name).alias("policy"),
            (F.col("tokens_before") - _tokens_evicted(policy)).alias("n_tokens"),
        )
        for name, policy in policies.items()
    ]
    exchanges = blocks.withColumn("costs", F.array(costs)).filter(
        (F.col("block") == source_block) & (entry_index % 2 == 0)
    )
    return exchanges.select(
        "conv_id",
        (F.floor(entry_index / 2) + 1).alias("exchange_no"),
        F.inline("costs"),
    )


def _tokens_evicted(policy: MemoryPolicy) -> Column:
    if policy.budget is None:
        return F.lit(0)
    order_col = "tokens_before" if policy.counts_tokens else "entries_before"
    retention_window = (
        Window.partitionBy("conv_id", "block")
        .orderBy(order_col)
        .rangeBetween(-policy.budget, 0)
    )
    return F.min("tokens_before").over(retention_window)


def _build_prior_transcripts(rows: DataFrame) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_pages_window = (
        Window.partitionBy("conv_id").orderBy("segment").rowsBetween(*preceding_frame)
    )
    prior_rows_window = segment_window().rowsBetween(*preceding_frame)
    # Only page numbers are shuffled by conversation. Each segment then fetches its earlier pages with a join.
    page_numbers = (
        rows.select(SEGMENT_KEYS)
        .distinct()
        .withColumn("page", F.collect_list("segment").over(prior_pages_window))
    )
    page_refs = repartition_for_compute(page_numbers, SEGMENT_KEYS).withColumn(
        "page", F.explode("page")
    )
    pages = (
        rows.groupBy(SEGMENT_KEYS)
        .agg(*segment_aggregates())
        .withColumnRenamed("segment", "page")
    )
    prior_history = (
        page_refs.join(pages.hint("merge"), ["conv_id", "page"])
        .groupBy(SEGMENT_KEYS)
        .agg(
            F.sum("n_exchanges").alias("n_inherited"),
            concat_ordered("history", "page", "\n").alias("pages"),
        )
    )
    segment_history = rows.withColumns(
        {
            "n_own": F.count("reply").over(prior_rows_window),
            "entries": F.collect_list("entry").over(prior_rows_window),
        }
    )
    # Spark cannot estimate the size of the collected pages, so hint a sort-merge join to prevent a broadcast.
    user_turns = segment_history.filter(F.col("role") == "user").join(
        prior_history.hint("merge"), SEGMENT_KEYS, "left"
    )
    return user_turns.select(
        "conv_id",
        "turn",
        (F.zeroifnull("n_inherited") + F.col("n_own")).alias("n_exchanges"),
        F.concat_ws("\n", "pages", "entries").alias("history"),
    )


def _summarize_once(messages: DataFrame, policy: MemoryPolicy) -> DataFrame:
    pages = repartition_for_compute(transcript_pages(messages), ["conv_id"])
    transcripts = pages.groupBy("conv_id").agg(
        concat_ordered("history", "first_turn", "\n").alias("history")
    )
    tails = repartition_for_compute(
        get_final_tails(build_transcript_rows(messages), policy), ["conv_id"]
    )
    tail = F.when(F.size("kept") > 0, format_history("kept"))
    joined = tails.withColumn("tail", tail).join(
        transcripts.hint("merge"), "conv_id", "left"
    )
    # A full transcript consists of the evicted entries, a newline and the tail.
    evicted = F.left(
        "history", F.length("history") - F.zeroifnull(F.length("tail") + 1)
    )
    prompt_values = {
        "summary": "",
        "evicted": F.when(F.col("n_entries") > F.size("kept"), evicted),
    }
    return generate_from_template(
        joined, UPDATE_SUMMARY_PROMPT, policy.summarizer, "summary", prompt_values
    ).select(
        "conv_id",
        "summary",
        F.concat_ws("\n", F.concat(F.lit(SUMMARY_LABEL), "summary"), "tail").alias(
            "history"
        ),
        CALL_ERROR,
    )
