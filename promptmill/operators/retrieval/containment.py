"""Exact substring matching of passages to documents, used as ground truth for retrieval evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.operators.hot_keys import broadcast_if_small
from promptmill.sources.storage import checkpoint_and_count

# Character n-gram lengths that documents can be split into. Longer n-grams give fewer false positives.
_PIECE_LENGTHS = (0, 1, 2, 4, 8, 16, 32)


def find_containing_documents(
    passages: DataFrame, passage_col: str, docs: DataFrame
) -> DataFrame:
    """Pair each passage with the ``doc_id`` of every document whose ``page_content`` contains it verbatim.

    Documents are split into non-overlapping character n-grams of length w. Wherever a passage of at
    least 2w - 1 characters occurs in a document, one of those n-grams starts within its first w characters.
    An equi-join on the n-grams therefore finds every true match, and only those candidates are verified.
    """
    passage = F.col(passage_col)
    width = F.col("_width")
    valid_widths = F.filter(
        F.lit(list(_PIECE_LENGTHS)), lambda length: 2 * length - 1 <= F.length(passage)
    )
    queries = passages.select(passage).dropna().distinct()
    queries = queries.withColumns(
        {"_width": F.array_max(valid_widths), "_sought": F.unhex(F.sha2(passage, 256))}
    )
    counts_by_width = dict(queries.groupBy(width).count().collect())

    starts = F.sequence(F.lit(1), F.greatest(width, F.lit(1)))
    anchor_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(passage.substr(start, width)))
    )
    n_anchors = sum(
        max(length, 1) * n_passages for length, n_passages in counts_by_width.items()
    )
    anchors = broadcast_if_small(
        queries.select("_sought", F.explode(anchor_hashes).alias("_piece")), n_anchors
    )

    doc_ngrams = _pieces(docs, list(counts_by_width))
    candidates, n_candidates = checkpoint_and_count(
        doc_ngrams.join(anchors, "_piece").drop("_piece").distinct()
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id"), n_candidates),
        "doc_id",
        "left_semi",
    )
    # Join the document text last to avoid duplicating it for every candidate passage.
    pairs = candidate_docs.select("doc_id", "page_content").join(
        candidates.join(queries, "_sought"), "doc_id"
    )
    return passages.join(
        pairs.filter(F.contains("page_content", passage)).select(passage, "doc_id"),
        passage_col,
    )


def _pieces(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Hash each document's non-overlapping character n-grams. Length 0 yields one empty n-gram per document."""
    patterns = F.lit(
        [f"(?s).{{{length}}}" if length else r"\A" for length in lengths]
    ).cast("array<string>")
    exploded = docs.select(
        "doc_id", "page_content", F.explode(patterns).alias("_pattern")
    )
    ngrams = exploded.select(
        "doc_id",
        F.explode(F.regexp_extract_all("page_content", "_pattern", 0)).alias("_text"),
    )
    return ngrams.select("doc_id", F.xxhash64("_text").alias("_piece"))
