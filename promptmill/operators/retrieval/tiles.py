"""Strategies for joining queries to index vectors: broadcast for small query sets, tiling otherwise."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from promptmill.operators.hot_keys import broadcast_if_small, repartition_for_compute
from promptmill.operators.retrieval.embedding import Vectors
from promptmill.operators.retrieval.matrices import row_slices
from promptmill.operators.retrieval.scoring import (
    PairSelector,
    best_of_stream,
    require_positive_k,
    score_pairs,
)
from promptmill.sources.storage import checkpoint_with_metrics

# Rows per side of a tile. At this size, the matrix multiplication outweighs the shuffle cost.
TILE_ROWS = 16_384

# Size limits for a streamed tile, in vector elements: the query block that a task holds (64 MB of floats), the
# index shard that Spark sorts for it (128 MB), and the batch of that shard that Python holds at a time (16 MB).
BLOCK_NUMBERS = 1 << 24
SHARD_NUMBERS = 1 << 25
PIECE_NUMBERS = 1 << 22

# A small set of broadcast queries is scored against this many index vector elements at a time (4 MB of floats).
_ELEMENTS_PER_SLICE = 1 << 20

_MAX_TASKS = 200_000


def scan_with_broadcast(
    queries: pa.Table, index: Vectors, selector: PairSelector, apart: str | None = None
) -> DataFrame:
    """Broadcast the collected ``queries`` and score them in one scan of the index, without a shuffle.

    If ``apart`` names an index key, pairs are selected separately for each of its non-null values.
    """
    index_df = index.rows()
    dimension = index.dimension
    queries_bc = index_df.sparkSession.sparkContext.broadcast(queries)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _split_by(batch, apart) if apart else [batch]:
                # Queries are preprocessed again for every slice, so make slices several times their size.
                for rows in row_slices(
                    len(group),
                    dimension,
                    max(_ELEMENTS_PER_SLICE, 4 * len(queries_bc.value) * dimension),
                ):
                    yield from score_pairs(
                        queries_bc.value,
                        pa.Table.from_batches([group[rows]]),
                        dimension,
                        selector,
                    )

    return index_df.mapInArrow(
        score_partition,
        _build_pair_schema(from_arrow_schema(queries.schema), index_df.schema),
    )


def scan_in_tiles(
    queries: Vectors,
    index: Vectors,
    selector: PairSelector,
    within: str | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Score two tables of any size, optionally restricted to pairs with the same value in the ``within`` column.

    Each group's queries are hash-partitioned into blocks and its index vectors into shards of about
    ``tile_rows`` rows each, and one task scores one block against one shard. A skewed group is
    therefore spread over many tasks, while small groups are not replicated.
    """
    group_cols = [within] if within else []
    combined = _union_queries_and_index(queries, index, *group_cols)
    if within:
        combined, n_tiles = _add_tile_counts(
            combined, queries, index, within, tile_rows
        )
    else:
        n_blocks, n_shards = (
            max(1, math.ceil(side.n_rows / tile_rows)) for side in (queries, index)
        )
        combined = combined.withColumns(
            {"_n_blocks": F.lit(n_blocks), "_n_shards": F.lit(n_shards)}
        )
        n_tiles = n_blocks * n_shards
    tiled = combined.withColumn(
        "_tile", F.explode(_tile_ids_for_row(queries.keys, index.keys))
    )

    query_columns = [*queries.keys, "embedding"]
    index_columns = [*index.keys, "embedding"]
    dimension = index.dimension

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        block = tile.select(query_columns).filter(tile["_is_query"])
        shard = tile.select(index_columns).filter(pc.invert(tile["_is_query"]))
        yield from score_pairs(block, shard, dimension, selector)

    # Use extra partitions so that several full tiles are unlikely to hash to the same task.
    tile_key = [*group_cols, "_tile"]
    n_tasks = min(4 * n_tiles, _MAX_TASKS)
    tiles = repartition_for_compute(
        tiled.drop("_n_blocks", "_n_shards"), tile_key, n_tasks
    ).groupBy(tile_key)
    return tiles.applyInArrow(
        score_tile, _build_pair_schema(queries.rows().schema, index.rows().schema)
    )


def stream_through_tiles(queries: Vectors, index: Vectors, k: int) -> DataFrame:
    """Return each query's top ``k`` pairs per index shard, for two large tables.

    A task keeps only its query block in memory and streams its shard. Tiles can therefore be much larger than
    in ``scan_in_tiles``, which reduces row replication. Each task processes one tile, bounded in bytes.
    """
    require_positive_k(k)
    n_blocks, n_shards = _compute_tile_grid(queries, index)
    combined = _union_queries_and_index(queries, index).withColumns(
        {"_n_blocks": F.lit(n_blocks), "_n_shards": F.lit(n_shards)}
    )
    tiled = combined.withColumn(
        "_tile",
        F.explode(_tile_ids_for_row(queries.keys, index.keys).cast("array<int>")),
    )
    # Query rows have null index keys, so they sort first.
    tiles = tiled.repartitionById(n_blocks * n_shards, "_tile").sortWithinPartitions(
        *index.keys, F.desc("_is_query")
    )

    query_columns = [*queries.keys, "embedding"]
    index_columns = [*index.keys, "embedding"]
    dimension = index.dimension
    batch_size = max(1, PIECE_NUMBERS // index.dimension)

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = []
        for batch in batches:
            n_queries = batch["_is_query"].true_count
            query_batches.append(batch.slice(0, n_queries).select(query_columns))
            if n_queries < len(batch):
                shard = (
                    index_batch.select(index_columns)
                    for index_batch in chain([batch.slice(n_queries)], batches)
                )
                yield from best_of_stream(
                    _drain_to_table(query_batches),
                    _coalesce_batches(shard, batch_size),
                    dimension,
                    k,
                )

    projected = tiles.select(*queries.keys, *index_columns, "_is_query")
    return projected.mapInArrow(
        score_tile, _build_pair_schema(queries.rows().schema, index.rows().schema)
    )


def _union_queries_and_index(
    queries: Vectors, index: Vectors, *group_cols: str
) -> DataFrame:
    query_df = queries.rows(*group_cols).withColumn("_is_query", F.lit(True))
    return query_df.unionByName(
        index.rows(*group_cols).withColumn("_is_query", F.lit(False)),
        allowMissingColumns=True,
    )


def _compute_tile_grid(queries: Vectors, index: Vectors) -> tuple[int, int]:
    """Return the smallest block and shard counts that meet the size limits and leave few cores idle in the last wave."""
    n_blocks = max(1, math.ceil(queries.n_rows * queries.dimension / BLOCK_NUMBERS))
    n_shards = max(1, math.ceil(index.n_rows * index.dimension / SHARD_NUMBERS))
    cores = index.frame.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_blocks * n_shards / cores)
    return n_blocks, n_waves * cores // n_blocks


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``n_rows`` rows. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield _drain_to_table(buffer)
    if buffer:
        yield _drain_to_table(buffer)


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Concatenate the batches into one contiguous table and clear the list, to avoid holding the rows twice."""
    concatenated = pa.concat_batches(batches)
    batches.clear()
    return pa.table(concatenated)


def _split_by(batch: pa.RecordBatch, column: str) -> list[pa.RecordBatch]:
    return [
        batch.filter(pc.equal(batch[column], value)) for value in batch[column].unique()
    ]


def _add_tile_counts(
    df: DataFrame, queries: Vectors, index: Vectors, within: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Add each group's block and shard counts to its rows, and return them with the tile count of all split groups."""
    group_keys = queries.frame.select(within, F.lit(True).alias("_is_query"))
    group_keys = group_keys.unionByName(
        index.frame.select(within, F.lit(False).alias("_is_query"))
    )
    group_sizes = group_keys.groupBy(within).agg(
        F.ceil(F.count_if(F.col("_is_query")) / tile_rows).alias("_n_blocks"),
        F.ceil(F.count_if(~F.col("_is_query")) / tile_rows).alias("_n_shards"),
    )
    split_groups, metrics = checkpoint_with_metrics(
        group_sizes.where(F.greatest("_n_blocks", "_n_shards") > 1),
        n_groups=F.count("*"),
        n_tiles=F.zeroifnull(F.sum(F.col("_n_blocks") * F.col("_n_shards"))),
    )
    split_groups = broadcast_if_small(split_groups, metrics["n_groups"])
    with_counts = (
        df.where(F.col(within).isNotNull())
        .join(split_groups, within, "left")
        .fillna(1, ["_n_blocks", "_n_shards"])
    )
    return with_counts.where(F.least("_n_blocks", "_n_shards") > 0), metrics["n_tiles"]


def _tile_ids_for_row(query_keys: Sequence[str], index_keys: Sequence[str]) -> Column:
    """Return a row's tile IDs (``block * n_shards + shard``): all shards for a query, all blocks for an index row."""
    n_blocks = F.col("_n_blocks").cast("bigint")
    n_shards = F.col("_n_shards").cast("bigint")
    block = F.pmod(F.xxhash64(*query_keys), n_blocks)
    shard = F.pmod(F.xxhash64(*index_keys), n_shards)
    query_tile_ids = F.sequence(block * n_shards, (block + 1) * n_shards - 1)
    index_tile_ids = F.sequence(shard, n_blocks * n_shards - 1, n_shards)
    return F.when(F.col("_is_query"), query_tile_ids).otherwise(index_tile_ids)


def _build_pair_schema(
    query_schema: StructType, index_schema: StructType
) -> StructType:
    keys = [
        field for field in [*query_schema, *index_schema] if field.name != "embedding"
    ]
    return StructType(
        [
            *(StructField(key.name, key.dataType) for key in keys),
            StructField("score", DoubleType()),
        ]
    )
