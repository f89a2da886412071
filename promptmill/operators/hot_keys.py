"""Per-key operations that stay parallel under data skew.

A window over ``partitionBy(key)`` sends all rows of a key to one task. These helpers split each key
into blocks of bounded size instead, so a single task only has to combine one small row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmill.sources.storage import checkpoint, checkpoint_and_count

MAX_BROADCAST_ROWS = 200_000
_BUILD_SIDE_ROWS_PER_TASK = 200_000


def broadcast_if_small(narrow_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``max_rows``, an upper bound on its size, is small enough."""
    return F.broadcast(narrow_df) if max_rows <= MAX_BROADCAST_ROWS else narrow_df


def hint_build_side(
    narrow_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Mark a narrow DataFrame of keys and numbers as an inner join's build side, so the wide side is streamed.

    Broadcasts if ``max_rows`` allows; otherwise uses a shuffle hash join with enough partitions to keep each small.
    """
    if max_rows <= MAX_BROADCAST_ROWS:
        return F.broadcast(narrow_df)
    return repartition_for_compute(
        narrow_df, keys, max_rows // _BUILD_SIDE_ROWS_PER_TASK + 1
    ).hint("shuffle_hash")


def repartition_for_compute(
    frame: DataFrame, keys: Sequence[Column | str], min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, at least one per core.

    AQE otherwise coalesces partitions by byte size, which leaves cores idle when rows are expensive to process.
    """
    return frame.repartition(
        max(min_partitions, get_compute_partition_count(frame.sparkSession)), *keys
    )


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows for each key, ranked from 1.

    Spark applies the limit in every task before the shuffle, for any ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_n_per_key(frame, keys, order, 1, "_place").drop("_place")


def limit_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Like ``top_n_per_key`` without the rank column, for a materialized, wide DataFrame with mostly unique keys.

    Keys with more than ``n`` rows are identified by hash and counted. If there are few, only their rows are
    shuffled. Reusing the result does not repeat the shuffle.
    """

    def limit_and_checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint(top_n_per_key(df, keys, order, n, "_place").drop("_place"))

    key_counts_df = frame.groupBy(F.xxhash64(*keys).alias("_crowded")).count()
    over_limit_keys_df, n_over_limit = checkpoint_and_count(
        key_counts_df.filter(F.col("count") > n).drop("count")
    )
    if not n_over_limit:
        return frame
    if n_over_limit > MAX_BROADCAST_ROWS:
        return limit_and_checkpoint(frame)
    join_condition = F.xxhash64(*keys) == F.col("_crowded")
    candidates_df, within_limit_df = (
        frame.join(F.broadcast(over_limit_keys_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    return within_limit_df.unionByName(limit_and_checkpoint(candidates_df))


def assign_range_blocks(
    frame: DataFrame, order: Sequence[str], block_col: str
) -> DataFrame:
    """Range-partition by ``order`` into ascending, numbered blocks of similar size, regardless of value distribution.

    The range boundaries are sampled, so the result is checkpointed to keep them stable downstream.
    """
    return checkpoint(
        frame.repartitionByRange(*order).withColumn(block_col, F.spark_partition_id())
    )


def add_prefix_sums(
    frame: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: Sequence[str],
    **value_exprs: Column,
) -> DataFrame:
    """Add an exclusive prefix sum per key for each named expression.

    ``block_col`` must ascend with ``order``. Each sum is the total of the preceding blocks plus
    the total of the preceding rows in the current block.
    """
    block_keys = [*keys, block_col]
    preceding_bounds = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(block_keys).orderBy(*order).rowsBetween(*preceding_bounds)
    )
    block_window = (
        Window.partitionBy(*keys).orderBy(block_col).rowsBetween(*preceding_bounds)
    )
    block_sums_df = frame.groupBy(block_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    offsets_df = block_sums_df.select(
        *block_keys,
        *(F.sum(name).over(block_window).alias(name) for name in value_exprs),
    )
    prefix_sums = {
        name: F.zeroifnull(F.col(name)) + F.zeroifnull(F.sum(expr).over(row_window))
        for name, expr in value_exprs.items()
    }
    return frame.join(
        offsets_df.dropna("all", subset=list(value_exprs)), block_keys, "left"
    ).withColumns(prefix_sums)


def salted_join(
    frame: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, using ``salt`` to spread each key across partitions."""
    salted_df = frame.withColumn("_salt", salt)
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def skew_safe_join(
    frame: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join a narrow ``lookup_df`` with one or a few rows per key, without sending a hot key to a single task.

    The lookup is counted and broadcast if small; otherwise the join is salted using ``salt_cols``.
    """
    return skew_safe_join_with_count(
        frame, *checkpoint_and_count(lookup_df), keys, salt_cols
    )


def skew_safe_join_with_count(
    frame: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Like ``skew_safe_join``, for a lookup that is already materialized and counted."""
    if n_lookup_rows <= MAX_BROADCAST_ROWS:
        return frame.join(F.broadcast(lookup_df), list(keys), "left")
    n_salts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(
        frame, lookup_df, keys, F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts))
    )
