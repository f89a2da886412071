"""Map-reduce and hierarchical summarization for text that does not fit in a single prompt."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.templates import render
from promptmill.functions.text import concat_ordered
from promptmill.models.chat import ChatModel
from promptmill.operators.corpus.chunking import ChunkingConfig, chunk_documents
from promptmill.operators.generation.inference import (
    CALL_ERROR,
    generate,
    generate_from_template,
)
from promptmill.operators.generation.text_tasks import SUMMARIZE_TEMPLATE, summarize
from promptmill.operators.hot_keys import assign_range_blocks, add_prefix_sums

MERGE_SUMMARIES_TEMPLATE = "Merge into one sentence:\n{summaries}"


def summarize_documents(
    docs_df: DataFrame, model: ChatModel, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``n_chunks`` and a ``summary`` for each ``doc_id``. The summary is null if there are no chunks.

    Each chunk is summarized, and one more call merges the summaries if there are several. If any
    chunk fails, the document gets a null summary rather than an incomplete one.
    """
    chunk_summaries_df = summarize(
        chunk_documents(docs_df, chunking, keep_empty=True),
        "page_content",
        model,
        "chunk_summary",
    )
    grouped_df = chunk_summaries_df.groupBy("doc_id").agg(
        F.count("chunk_no").cast("int").alias("n_chunks"),
        F.when(
            F.count(CALL_ERROR) == 0, concat_ordered("chunk_summary", "chunk_no", "\n")
        ).alias("summaries"),
        F.min(CALL_ERROR).alias(CALL_ERROR),
    )
    needs_merge = F.col("n_chunks") > 1
    merge_values = {"summaries": F.when(needs_merge, F.col("summaries"))}
    merged_df = generate_from_template(
        grouped_df, MERGE_SUMMARIES_TEMPLATE, model, "summary", merge_values
    )
    summary = F.when(needs_merge, F.col("summary")).otherwise(F.col("summaries"))
    return merged_df.select("doc_id", "n_chunks", summary.alias("summary"), CALL_ERROR)


def tree_summarize(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    text_col: str,
    model: ChatModel,
    fan_in: int = 8,
) -> DataFrame:
    """Reduce each key's non-null texts to one ``summary`` through a tree of model calls.

    Each level summarizes groups of ``fan_in`` consecutive texts until one remains. No prompt or
    group exceeds ``fan_in`` texts, so even a hot key is distributed across all tasks.
    ``order`` must be unique within a key. Also returns ``n_texts``, ``n_levels`` and ``n_calls``.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    non_null_df = df.filter(F.col(text_col).isNotNull()).select(
        *keys, *order, F.col(text_col).alias("summary")
    )
    blocks_df = assign_range_blocks(non_null_df, [*keys, *order], "block")
    max_texts_per_key = (
        blocks_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    )
    leaves_df = add_prefix_sums(
        blocks_df, keys, "block", order, position=F.lit(1)
    ).withColumns(
        {
            "n_texts": F.lit(1),
            "n_levels": F.lit(0),
            "n_calls": F.lit(0),
            CALL_ERROR: F.lit(None).cast("string"),
        }
    )
    reduce_level = _make_reduce_step(keys, model, fan_in)
    level_df = reduce_level(leaves_df)
    texts_per_node = fan_in
    while texts_per_node < max_texts_per_key:
        level_df = reduce_level(level_df)
        texts_per_node = texts_per_node * fan_in
    return level_df.drop("position")


def _make_reduce_step(
    keys: Sequence[str], model: ChatModel, fan_in: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that reduces one tree level to the next. Fully reduced keys skip the model call."""
    parent = F.expr(f"position div {fan_in}").alias("parent")
    agg_exprs = [
        concat_ordered("summary", "position", "\n\n").alias("text"),
        F.count("*").alias("n_children"),
        F.sum("n_texts").alias("n_texts"),
        F.max("n_levels").alias("n_levels"),
        F.sum("n_calls").alias("n_calls"),
        F.min(CALL_ERROR).alias(CALL_ERROR),
    ]
    # Positions are contiguous, so a key has only one text left if its first group has a single child.
    is_finished = (
        (F.col("parent") == 0) & (F.col("n_children") == 1) & (F.col("n_levels") > 0)
    )
    prompt = F.when(~is_finished & F.isnull(CALL_ERROR), render(SUMMARIZE_TEMPLATE))
    node_cols = [
        F.col("parent").alias("position"),
        F.when(is_finished, F.col("text")).otherwise(F.col("summary")).alias("summary"),
        "n_texts",
        (F.col("n_levels") + (~is_finished).cast("int")).alias("n_levels"),
        (F.col("n_calls") + F.isnotnull("prompt").cast("int")).alias("n_calls"),
    ]

    def reduce_level(level_df: DataFrame) -> DataFrame:
        grouped_df = (
            level_df.groupBy(*keys, parent).agg(*agg_exprs).withColumn("prompt", prompt)
        )
        return generate(grouped_df, "prompt", model, "summary").select(
            *keys, *node_cols, CALL_ERROR
        )

    return reduce_level
