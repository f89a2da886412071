"""Format conversations for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.chat.layouts import LAYOUTS, Layout, normalize_turns
from promptmill.llm.chat.template import ChatTemplate
from promptmill.llm.frames import with_struct_fields
from promptmill.operators.hot_keys import skew_safe_join


def format_conversations(
    records: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    record_col: str = "record",
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render JSON records of mixed layouts into ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

    A record may contain one or more turns and is ordered within its conversation by the integer ``turn_col``.
    Each part covers ``turns_per_part`` turn numbers, which distributes very large conversations across tasks;
    concatenating all ``n_parts`` parts in order gives the full conversation. Records with a null turn number come
    last, in the null part. Ties are broken by role and text, and duplicate records are preserved.

    Null roles and texts become empty strings, and null ids form one conversation. Records that match no layout
    add no turns and are counted in ``n_unreadable``. Other columns are not read.
    """
    input_df = records.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.col(record_col).alias("record"),
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    grouped = normalize_turns(input_df, layouts=layouts).groupBy("conv_id", part)
    parts = grouped.agg(
        F.sort_array(F.collect_list(F.struct("turn", "turns"))).alias("records"),
        F.count_if(F.col("layout").isNull()).alias("n_unreadable"),
    )
    parts_with_counts = _with_part_counts(
        parts, input_df.select("conv_id", part).distinct()
    )
    return with_struct_fields(
        parts_with_counts, template.render(F.flatten("records.turns"))
    ).drop("records")


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and return the sizes and SHA-256 digests of each conversation's turns and loss text.

    Parts are parsed before the shuffle. A digest needs the full text in one value, so the text of multi-part
    conversations is shuffled; for single-part conversations, only the digests are.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {
        "lines": F.array_join(lines, ""),
        "loss": template.loss_text(formatted, F.col("loss_spans")),
    }
    parsed_df = parts.withColumn("turns", template.parse(formatted)).withColumns(texts)

    is_single_part = F.col("n_parts") == 1
    sortable_part = F.struct(F.col("part").isNull().alias("unnumbered"), "part", *texts)
    sorted_parts = F.sort_array(F.collect_list(F.when(~is_single_part, sortable_part)))
    digests = F.coalesce(
        F.first(F.when(is_single_part, _build_audit_digests(*texts))),
        _build_audit_digests(*(F.array_join(sorted_parts[name], "") for name in texts)),
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digests.alias("digests"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    return conversations.select("conv_id", "n_turns", "digests.*", "formatted_chars")


def _with_part_counts(parts: DataFrame, part_numbers: DataFrame) -> DataFrame:
    """Add ``n_parts``, joining counts only for the few multi-part conversations.

    The join key is wrapped in a struct to make the join null-safe.
    """
    join_key = F.struct("conv_id").alias("key")
    multi_part_counts = (
        part_numbers.groupBy(join_key)
        .agg(F.count("*").alias("n_parts"))
        .filter("n_parts > 1")
    )
    return (
        skew_safe_join(
            parts.select("*", join_key), multi_part_counts, ["key"], ["part"]
        )
        .drop("key")
        .fillna(1, ["n_parts"])
    )


def _build_audit_digests(lines: Column | str, loss_text: Column | str) -> Column:
    return F.struct(
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )
