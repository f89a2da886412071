"""Packing of tokenized documents into fixed-length training sequences."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import (
    CHUNK_SIZE,
    to_binary_array,
    chunk_by_weight,
    take_slices,
)
from promptmill.llm.frames import sanitize_text
from promptmill.llm.tokens.bpe import ID_TYPE, Encoder
from promptmill.llm.tokens.differencing import partition_by_differencing, pack_windows
from promptmill.llm.tokens.vocabulary import Vocabulary
from promptmill.operators.hot_keys import get_compute_partition_count

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCE_BITS = 32
_ROW_BYTES = 64
_MAX_TRIM_ITERATIONS = 8


@dataclass(frozen=True)
class PackingRules:
    """Packing configuration. Sequences hold at most ``capacity`` tokens, and ``end_id`` is appended to each document.

    Documents are packed in bundles (hash buckets) of about ``bundle_bytes`` of text. They are split more than the
    capacity requires only while a bundle's sequence count exceeds its lower bound by more than the fraction
    ``max_waste``.
    """

    capacity: int = 1024
    end_id: int = 0
    max_waste: float = 0.005
    bundle_bytes: int = CHUNK_SIZE

    def __post_init__(self):
        if min(self.capacity, self.bundle_bytes) < 1:
            raise ValueError("capacity and bundle_bytes must be positive")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece. Each token is in exactly one piece.

    A piece has the document's integer id, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its binary ``ids``, and its ``offset`` in the sequence ``sequence_id``. Pieces are contiguous within a sequence,
    but sequence ids may have gaps.

    Documents are assigned to bundles by a hash of id and text, so sources and duplicates are evenly distributed and
    the result is unaffected by partitioning or task retries. A null or empty text produces only the end token.
    Rows with a null or duplicate id are packed as separate documents. Other columns are not read.
    """
    docs_df = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    n_bytes = (
        docs_df.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    bundle_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(n_bytes / rules.bundle_bytes))
    )
    # Assign bundles to partitions round-robin; hashing them again would cause significant skew.
    n_partitions = get_compute_partition_count(documents.sparkSession)
    bundled_df = docs_df.select(
        bundle_id.cast("int").alias("bundle"), "*"
    ).repartitionById(n_partitions, "bundle")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_bundles(batches, Encoder(vocabulary), rules)

    pieces_df = bundled_df.sortWithinPartitions("bundle", "doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )
    return pieces_df.withColumnRenamed("doc_id", id_col)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has ``n_tokens``, ``piece_lengths`` for building an attention mask, and the padded binary ``ids``.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    lengths = F.col("pieces.length").alias("piece_lengths")
    return sequences_df.select(
        "sequence_id", "n_tokens", lengths, padded_ids.alias("ids")
    )


def plan_sequences(
    doc_tokens: Sequence[int], rules: PackingRules
) -> list[dict[int, int]]:
    """Return one mapping per sequence, from a document's index in ``doc_tokens`` to its token count in that sequence.

    Long documents first fill whole sequences, and the remainders are balanced by differencing. If the remainders
    are too large to pack well, the overflow of each overfull window is first split off to fill gaps in other windows.
    """
    capacity = rules.capacity
    full_sequences = [
        {doc: capacity}
        for doc, n_tokens in enumerate(doc_tokens)
        for _ in range(n_tokens // capacity)
    ]
    doc_indices = [
        doc for doc, n_tokens in enumerate(doc_tokens) if n_tokens % capacity
    ]
    sizes = [doc_tokens[doc] % capacity for doc in doc_indices]
    n_target_windows = int(
        math.ceil(sum(doc_tokens) / capacity) * (1 + rules.max_waste)
    ) - len(full_sequences)
    for _ in range(_MAX_TRIM_ITERATIONS):
        overfull = [
            (load - capacity, items)
            for load, items in partition_by_differencing(sizes, n_target_windows)
            if load > capacity
        ]
        if not overfull:
            break
        for overflow, items in overfull:
            longest = max(items, key=sizes.__getitem__)
            if split_size := min(overflow, sizes[longest] // 2):
                sizes[longest] -= split_size
                sizes.append(split_size)
                doc_indices.append(doc_indices[longest])
    windows = pack_windows(sizes, capacity, n_target_windows)
    return full_sequences + [
        _sum_tokens_by_document((sizes[item], doc_indices[item]) for item in window)
        for window in windows
    ]


def _sum_tokens_by_document(items: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Sum token counts by document, so that parts of a document in the same window become a single piece."""
    token_counts = Counter()
    for size, doc in items:
        token_counts[doc] += size
    return token_counts


def _pack_bundles(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, rules: PackingRules
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for bundle_id, bundle_rows in groupby(rows, itemgetter(0)):
        next_sequence_id = bundle_id << _SEQUENCE_BITS
        # A bundle needs multiple chunks only if it has very long documents or many duplicates of one row.
        for chunk in chunk_by_weight(
            bundle_rows, lambda row: len(row[2]) + _ROW_BYTES, 2 * rules.bundle_bytes
        ):
            _, doc_ids, texts = zip(*chunk)
            ids, doc_offsets = encoder.encode(texts)
            ids = np.insert(ids, doc_offsets[1:], rules.end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            sequences = plan_sequences(np.diff(doc_offsets).tolist(), rules)
            yield _pieces(
                pa.array(doc_ids, pa.int64()),
                ids,
                doc_offsets,
                sequences,
                next_sequence_id,
            )
            next_sequence_id += len(sequences)


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    sequences: list[dict[int, int]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    tokens_consumed = [0] * len(doc_ids)
    placements = []
    for sequence_id, token_counts in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc, length in token_counts.items():
            placements.append((doc, tokens_consumed[doc], length, sequence_id, offset))
            tokens_consumed[doc] += length
            offset += length
    doc_indices, starts, lengths, sequence_ids, offsets = np.array(
        placements, np.int64
    ).T
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                *take_slices(ids, doc_offsets[doc_indices] + starts, lengths)
            ),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
