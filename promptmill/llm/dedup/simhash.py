"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Similar texts produce fingerprints with a small Hamming distance.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.dedup.components import connected_components
from promptmill.llm.dedup.popcount_grid import FINGERPRINT_BITS, PopcountGrid
from promptmill.llm.frames import unique_column_name, sanitize_text
from promptmill.operators.hot_keys import skew_safe_join, first_per_key
from promptmill.sources.storage import checkpoint_with_metrics

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. Each bit is a strict majority vote over the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are weighted by frequency. A text shorter
    than ``shingle_words`` words forms a single shingle, and null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``grid.max_distance``. They are deduplicated
    before the join, and texts are never shuffled. Null and blank texts all hash to zero, so they form one group.
    Duplicate rows are preserved, and sharing an id does not connect rows. ``component_id`` is null only if every
    id in the group is null. Other columns are not read. Very large corpora use a finer grid, which does not
    change the result.
    """
    groups = _assign_duplicate_groups(documents, id_col, text_col, shingle_words, grid)
    return groups.select(
        F.col("row.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash; if both id and hash
    are equal, an arbitrary row is kept.
    """
    key_col = unique_column_name(documents, "_row")
    groups = _assign_duplicate_groups(documents, id_col, text_col, shingle_words, grid)
    canonical_keys = groups.filter(F.col("row") == F.col("first")).select(
        F.col("row").alias(key_col)
    )
    keyed_df = documents.select(
        _row_key(id_col, text_col).alias(key_col), F.struct("*").alias("columns")
    )
    return (
        first_per_key(keyed_df, [key_col], [key_col])
        .join(canonical_keys, key_col, "left_semi")
        .select("columns.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    grid: PopcountGrid,
) -> DataFrame:
    """Return each document's key (``row``), its ``fingerprint``, and the smallest key in its group (``first``)."""
    key = _row_key(id_col, text_col)
    hashed_df = documents.select(
        key.alias("row"), fingerprint(text_col, shingle_words).alias("fingerprint")
    )
    fingerprints, metrics = checkpoint_with_metrics(
        hashed_df, n_points=F.approx_count_distinct("fingerprint")
    )
    components = connected_components(
        grid.sized_for(metrics["n_points"]).links(
            fingerprints.select("fingerprint").distinct()
        )
    )
    assignments = skew_safe_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        ["row"],
    )
    assignments = assignments.withColumn("root", F.coalesce("root", "fingerprint"))
    duplicate_groups = (
        assignments.groupBy("root")
        .agg(F.min("row").alias("first"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return skew_safe_join(
        assignments, duplicate_groups.drop("n_rows"), ["root"], ["row"]
    ).withColumn("first", F.coalesce("first", "row"))


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that sorts by id (nulls last), with a text hash to disambiguate null or duplicate ids."""
    doc_id = F.col(id_col)
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )
