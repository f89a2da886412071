"""Process each conversation's rows in order despite late, duplicate or out-of-order delivery.

Only a conversation's contiguous positions 0, 1, 2, ... are processed. Rows after a gap are buffered
in a table and duplicates are dropped, so the output never depends on micro-batch boundaries.
There is no watermark, so late rows are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.operators.hot_keys import skew_safe_join, skew_safe_join_with_count
from promptmill.sources.storage import checkpoint, checkpoint_and_count
from promptmill.sources.stored import JobOutput, StoredTable
from promptmill.streaming.lookups import BatchKeys
from promptmill.streaming.sinks import for_each_batch

Step = Callable[[DataFrame, DataFrame | None], DataFrame]
_CURSOR_COLUMNS = ["next_position", "keep_from"]


def apply_in_order(
    stream: DataFrame, position: str, output: JobOutput, step: Step
) -> None:
    """Call ``step`` on each micro-batch with the ready rows and any previous ``(conv_id, saved)`` state.

    ``step`` must upsert its results by key and return, for each changed conversation, its ``saved`` state
    and a ``keep_from`` position. Rows from that position onward are passed to it again; those before
    ``next_position`` are context only. The rows may contain duplicates. An interrupted batch is
    reprocessed, while replaying a completed batch emits no rows again.
    """
    for_each_batch(stream, output, _Sequencer(stream, position, output, step).receive)


class _Sequencer:
    """Buffers rows in the ``received`` table and tracks each conversation's progress in ``cursors``."""

    def __init__(self, stream: DataFrame, position: str, output: JobOutput, step: Step):
        self._position, self._step = position, step
        self._cursors = output.table("cursors", key=["conv_id"])
        self._received = StoredTable(
            stream.sparkSession, output.path("received"), thin_out=self._still_needed
        )

    def receive(self, batch: DataFrame) -> None:
        df, cursors = self._with_stored(self._received.add(batch))
        gaps, n_gaps = checkpoint_and_count(self._first_gaps(df))
        joined = skew_safe_join_with_count(
            df, gaps, n_gaps, ["conv_id"], [self._position]
        )
        ready_rows = joined.filter(F.col(self._position) < F.col("gap")).drop(
            "gap", "keep_from"
        )
        state = None if cursors is None else cursors.select("conv_id", "saved").dropna()
        new_state = self._step(ready_rows, state)
        if cursors is not None:
            new_state = new_state.unionByName(
                cursors.drop("next_position").join(new_state, "conv_id", "left_anti")
            )
        updated_cursors = gaps.withColumnRenamed("gap", "next_position").join(
            new_state, "conv_id", "left"
        )
        self._cursors.add(updated_cursors.fillna(0, ["keep_from"]))

    def _with_stored(self, batch: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the retained rows of the batch's conversations joined to their cursors, plus those cursors."""
        if not self._cursors.exists():
            return (
                batch.withColumns(
                    dict.fromkeys(_CURSOR_COLUMNS, F.lit(0).cast("bigint"))
                ),
                None,
            )
        batch_keys = BatchKeys(batch, "conv_id")
        cursors = checkpoint(batch_keys.rows_in(self._cursors.read()))
        df = batch_keys.rows_in(self._received.read())
        df = skew_safe_join_with_count(
            df, cursors.drop("saved"), batch_keys.count, ["conv_id"], [self._position]
        )
        return (
            checkpoint(
                df.fillna(0, _CURSOR_COLUMNS).filter(
                    F.col(self._position) >= F.col("keep_from")
                )
            ),
            cursors,
        )

    def _first_gaps(self, df: DataFrame) -> DataFrame:
        """Return the first missing position of each conversation that has unprocessed rows."""
        pending = df.filter(F.col(self._position) >= F.col("next_position"))
        stack_expr = f"stack(3, {self._position}, true, {self._position} + 1, false, next_position, false) AS (at, filled)"
        positions = (
            pending.selectExpr("conv_id", stack_expr)
            .groupBy("conv_id", "at")
            .agg(F.max("filled").alias("filled"))
        )
        return (
            positions.filter("NOT filled")
            .groupBy("conv_id")
            .agg(F.min("at").alias("gap"))
        )

    def _still_needed(self, df: DataFrame) -> DataFrame:
        if not self._cursors.exists():
            return df
        joined = skew_safe_join(
            df,
            self._cursors.read().select("conv_id", "keep_from"),
            ["conv_id"],
            [self._position],
        )
        return joined.filter(F.col(self._position) >= F.zeroifnull("keep_from")).select(
            df.columns
        )
