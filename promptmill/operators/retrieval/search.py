"""Exact search by cosine similarity.

Hits are ranked by score rounded to six decimals, then by the index keys. Invalid embeddings, such as
zero vectors, never match on either side.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.columns import create_single_row_df, union_by_name
from promptmill.functions.scores import round_score
from promptmill.models.embedders import Embedder
from promptmill.operators.corpus.chunking import (
    ChunkingConfig,
    chunk_documents,
    chunk_by_sizes,
)
from promptmill.operators.hot_keys import skew_safe_join, broadcast_if_small
from promptmill.operators.retrieval.cells import CellIndex
from promptmill.operators.retrieval.centres import MAX_CENTROID_ELEMENTS
from promptmill.operators.retrieval.embedding import (
    Vectors,
    embed_texts,
    require_comparable,
    require_embedder,
)
from promptmill.operators.retrieval.hits import enrich_hits, rank_hits
from promptmill.operators.retrieval.scoring import best_pairs, make_threshold_selector
from promptmill.operators.retrieval.tiles import (
    TILE_ROWS,
    scan_in_tiles,
    scan_with_broadcast,
    stream_through_tiles,
)
from promptmill.sources.storage import checkpoint

DEFAULT_K = 4

# Queries are broadcast if they have at most this many vector elements in total (8 MB of floats).
MAX_BROADCAST_NUMBERS = 1 << 21

# A query is shuffled to every cell that it cannot prune, so cells must be as large as tiles.
# Building them is only worthwhile with many cells to prune and many queries to benefit.
VECTORS_PER_CELL = TILE_ROWS
MIN_CELLS_TO_PRUNE = 16
MIN_QUERIES_TO_PRUNE = TILE_ROWS


def similarity_join(
    queries: Vectors, index: Vectors, k: int = DEFAULT_K, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each query's keys with the ``rank``, keys, ``score`` and ``carry`` columns of its ``k`` nearest rows.

    Small query sets are broadcast; larger ones use ``partitioned_similarity_join``. The ``carry``
    columns are joined to the hits afterwards, so wide text columns are never shuffled with the vectors.
    """
    require_comparable(queries, index)
    if _can_broadcast(queries):
        pairs = scan_with_broadcast(queries.rows().toArrow(), index, best_pairs(k))
        hits = rank_hits(pairs, queries.keys, index.keys, k)
    else:
        hits = partitioned_similarity_join(queries, index, k)
    return enrich_hits(hits, queries.n_rows * k, index.frame, index.keys, carry)


def partitioned_similarity_join(
    queries: Vectors, index: Vectors, k: int = DEFAULT_K, within: str | None = None
) -> DataFrame:
    """Compute the same hits as ``similarity_join`` when neither side fits on one machine.

    If ``within`` is set, a query only matches rows with the same non-null value in that column.
    Each task prunes the vectors in its tile that cannot be hits. A large index is streamed against query blocks,
    and a large group is partitioned into cells, so that a query is not shuffled to most of them. If there
    are enough queries to fill a tile, they are deduplicated before the search and the hits are joined back.
    """
    require_comparable(queries, index)
    if queries.n_rows < MIN_QUERIES_TO_PRUNE:
        return _search_tiles(queries, index, k, within)
    group_cols = [within] if within else []
    hash_cols = {
        f"_digest_{seed}": F.xxhash64(F.lit(seed), "embedding", *group_cols)
        for seed in (1, 2)
    }
    hashed_queries = queries.rows(*group_cols).withColumns(hash_cols)
    distinct = checkpoint(
        hashed_queries.select(*hash_cols, "embedding", *group_cols).dropDuplicates(
            list(hash_cols)
        )
    )
    hits = _search_pruned(
        replace(queries, frame=distinct, keys=list(hash_cols)), index, k, within
    )
    joined = skew_safe_join(
        hashed_queries.select(*queries.keys, *hash_cols),
        hits,
        list(hash_cols),
        queries.keys,
    )
    return joined.filter(F.col("rank").isNotNull()).drop(*hash_cols)


def threshold_join(queries: Vectors, index: Vectors, min_score: float) -> DataFrame:
    """Return the keys and ``score`` of every query-index pair with cosine similarity of at least ``min_score``."""
    require_comparable(queries, index)
    if _can_broadcast(queries):
        pairs = scan_with_broadcast(
            queries.rows().toArrow(), index, make_threshold_selector(min_score)
        )
    else:
        pairs = scan_in_tiles(queries, index, make_threshold_selector(min_score))
    return pairs.filter(round_score(F.col("score")) >= min_score)


def similarity_search(
    index: Vectors,
    text: str,
    embedder: Embedder,
    k: int = DEFAULT_K,
    carry: Sequence[str] = ("page_content",),
) -> DataFrame:
    """Return the ``k`` index rows most similar to ``text``, ordered by rank."""
    require_embedder(index, embedder.name, embedder.dimension)
    text_df = create_single_row_df(
        index.frame.sparkSession, _query=F.lit(0), text=F.lit(text).cast("string")
    )
    query = (
        embed_texts(text_df.dropna(), "text", embedder)
        .select("_query", "embedding")
        .toArrow()
    )
    hits = rank_hits(
        scan_with_broadcast(query, index, best_pairs(k)), ["_query"], index.keys, k
    ).drop("_query")
    collected_hits = hits.toArrow()
    key = index.keys[0]
    # Filter on the hit keys so that Parquet predicate pushdown skips nearly all text in the index.
    filtered_index = index.frame.filter(
        F.col(key).isin(collected_hits[key].to_pylist())
    )
    materialized_hits = index.frame.sparkSession.createDataFrame(
        collected_hits, hits.schema
    )
    return (
        enrich_hits(materialized_hits, k, filtered_index, index.keys, carry)
        .orderBy("rank")
        .limit(k)
    )


def search_documents(
    queries: Vectors,
    docs: DataFrame,
    id_cols: Sequence[str],
    embedder: Embedder,
    chunking: ChunkingConfig = ChunkingConfig(),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Search raw documents ad hoc. For small query sets, chunking, embedding and scoring run in a single pass."""
    keys = [*id_cols, "chunk_no"]
    embedded = embed_texts(
        chunk_documents(docs, chunking), "page_content", embedder
    ).select(*keys, "embedding")
    chunks = embedded if _can_broadcast(queries) else checkpoint(embedded)
    return similarity_join(
        queries, Vectors(chunks, keys, embedder.dimension, embedder.name), k
    )


def search_in_chunk_sizes(
    queries: Vectors,
    docs: DataFrame,
    id_cols: Sequence[str],
    embedder: Embedder,
    sizes: Sequence[int],
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the hits of ``search_documents`` for each ``chunk_size``, in one pass over the documents."""
    keys = [*id_cols, "chunk_no"]
    embedded = embed_texts(chunk_by_sizes(docs, sizes), "page_content", embedder)
    chunks = Vectors(embedded, ["chunk_size", *keys], embedder.dimension, embedder.name)
    require_comparable(queries, chunks)
    if _can_broadcast(queries):
        pairs = scan_with_broadcast(
            queries.rows().toArrow(), chunks, best_pairs(k), apart="chunk_size"
        )
        return rank_hits(pairs, [*queries.keys, "chunk_size"], keys, k)
    checkpointed = checkpoint(chunks.rows())
    indexes = (
        chunks.with_frame(checkpointed.filter(F.col("chunk_size") == size))
        for size in sorted(set(sizes))
    )
    hits = union_by_name(
        [partitioned_similarity_join(queries, index, k) for index in indexes]
    )
    return hits.select(*queries.keys, "chunk_size", "rank", *keys, "score")


def _search_tiles(
    queries: Vectors, index: Vectors, k: int, within: str | None
) -> DataFrame:
    return rank_hits(
        scan_in_tiles(queries, index, best_pairs(k), within),
        queries.keys,
        index.keys,
        k,
    )


def _search_pruned(
    queries: Vectors, index: Vectors, k: int, within: str | None
) -> DataFrame:
    """Choose a strategy by size: stream a large index, use a cell index for large groups, otherwise scan tiles."""

    def search_cells(group_queries: Vectors, group_index: Vectors) -> DataFrame:
        n_cells = min(
            group_index.n_rows // VECTORS_PER_CELL,
            MAX_CENTROID_ELEMENTS // group_index.dimension,
        )
        return CellIndex.build(
            group_index, n_cells=n_cells, max_k=k, within=within
        ).search_exactly(group_queries, k)

    min_rows = MIN_CELLS_TO_PRUNE * VECTORS_PER_CELL
    if queries.n_rows < MIN_QUERIES_TO_PRUNE or index.n_rows < min_rows:
        return _search_tiles(queries, index, k, within)
    if within is None:
        return rank_hits(
            stream_through_tiles(queries, index, k), queries.keys, index.keys, k
        )
    large_groups = checkpoint(
        index.frame.groupBy(within).count().filter(F.col("count") >= min_rows)
    )
    large_groups = broadcast_if_small(large_groups, index.n_rows // min_rows)

    def filter_inputs(join_type: str) -> list[Vectors]:
        return [
            side.with_frame(side.frame.join(large_groups, within, join_type))
            for side in (queries, index)
        ]

    return search_cells(*filter_inputs("left_semi")).unionByName(
        _search_tiles(*filter_inputs("left_anti"), k, within)
    )


def _can_broadcast(queries: Vectors) -> bool:
    return queries.n_rows * queries.dimension <= MAX_BROADCAST_NUMBERS
