"""Resumable inference: an interrupted run can continue without paying again for stored replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.models.chat import ChatModel
from promptmill.operators.generation.inference import (
    CALL_ERROR,
    generate,
    store_replies,
)
from promptmill.operators.hot_keys import first_per_key, repartition_for_compute
from promptmill.sources.storage import checkpoint_and_count
from promptmill.sources.stored import StoredTable


class ReplyTable:
    """Persisted run state: ``attempt``, ``reply``, ``call_error`` and ``resumed`` for each key.

    Each row also records its ``model`` and ``prompt_hash``; changing either increments the version, ``edition``.
    Deduplication prefers the latest version, then successful replies over failures, then the highest attempt.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = list(keys)
        self._table = StoredTable(
            spark,
            path,
            keys,
            prefer=["edition DESC", "isnull(reply) ASC", "attempt DESC"],
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def import_log(self, log_df: DataFrame, keys_df: DataFrame) -> None:
        """Import another run's logged results for the keys in ``keys_df``, which must have one row per key.

        The log records neither model nor prompt, so imported replies are valid for any model and prompt.
        """
        deduped_df = first_per_key(
            log_df, self._keys, [F.isnull("reply"), F.desc("attempt")]
        )
        # Use an inner join: a semi-join would be pushed below the window and shuffle every row of a hot key.
        deduped_df = deduped_df.join(keys_df.select(self._keys), self._keys)
        imported_df = deduped_df.withColumns(
            {"edition": F.lit(0), "prompt_hash": F.lit(None).cast("bigint")}
        )
        self._table.add_missing(self._rows(imported_df, None), [*self._keys, "attempt"])

    def resume(
        self, prompts_df: DataFrame, model: ChatModel, n_batches: int | None = None
    ) -> None:
        """Call the model for each ``prompt`` that it has not answered yet.

        Replies are committed in ``n_batches`` batches, so an interruption loses at most one batch of calls.
        By default, the batch count grows by one each time the number of calls quadruples.
        """
        is_first_run = not self._table.exists()
        pending_df, n_pending = checkpoint_and_count(self._pending(prompts_df, model))
        if not n_pending and not is_first_run:
            return
        n_batches = n_batches or max(1, n_pending.bit_length() // 2)
        for batch_id in range(n_batches):
            batch_df = pending_df.filter(
                F.pmod(F.xxhash64(*self._keys), n_batches) == batch_id
            )
            store_replies(
                self._rows(generate(batch_df, "prompt", model), model.name),
                self._table,
                add=True,
            )

    def _pending(self, prompts_df: DataFrame, model: ChatModel) -> DataFrame:
        pending_df = prompts_df.dropna(subset=["prompt"]).select(
            *self._keys, "prompt", F.xxhash64("prompt").alias("hash")
        )
        counter_cols = {"attempt": F.lit(1), "edition": F.lit(0)}
        if self._table.exists():
            is_stale = (
                (F.col("model") != model.name) | (F.col("prompt_hash") != F.col("hash"))
            ).eqNullSafe(True)
            existing_df = self.read().withColumn(
                "reply", F.when(F.col("reply").isNotNull(), True)
            )
            pending_df = pending_df.join(existing_df, self._keys, "left").filter(
                F.col("reply").isNull() | is_stale
            )
            version = F.zeroifnull("edition") + is_stale.cast("int")
            counter_cols = {"attempt": F.zeroifnull("attempt") + 1, "edition": version}
        versioned_df = pending_df.withColumns(counter_cols).select(
            *self._keys, "prompt", "hash", *counter_cols
        )
        return repartition_for_compute(
            versioned_df, ["hash", *self._keys]
        ).withColumnRenamed("hash", "prompt_hash")

    def _rows(self, replies_df: DataFrame, model_name: str | None) -> DataFrame:
        provenance_cols = [
            F.lit(model_name is not None).alias("resumed"),
            F.lit(model_name).cast("string").alias("model"),
        ]
        return replies_df.select(
            *self._keys,
            "attempt",
            "reply",
            CALL_ERROR,
            *provenance_cols,
            "prompt_hash",
            "edition"
        )
