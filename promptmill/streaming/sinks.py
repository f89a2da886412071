"""Streaming sinks that write to a job's output folder.

The checkpoint is stored in the same folder, so a restarted job resumes where it stopped. A query
terminates once it has processed all available data, unless ``spark.promptmill.stream.interval``
(such as ``1 minute``) sets a processing-time trigger.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from promptmill.operators.generation.inference import (
    CALL_ERROR,
    failure_count_columns,
    log_failures,
)
from promptmill.sources.storage import Folder
from promptmill.sources.stored import JobOutput

INTERVAL_CONF_KEY = "spark.promptmill.stream.interval"


def append_to_files(stream_df: DataFrame, output: JobOutput, name: str) -> DataFrame:
    """Append every row exactly once to the Parquet folder ``name`` and return its full contents.

    Failed model calls are counted in the query's observed metrics and logged. The ``call_error``
    column is written to storage but dropped from the returned DataFrame.
    """
    spark = stream_df.sparkSession
    path = output.path(name)
    if CALL_ERROR in stream_df.columns:
        stream_df = stream_df.observe("model_calls", *failure_count_columns())
    query = _run_query(
        spark, stream_df.writeStream.format("parquet").option("path", path), output
    )
    for progress in query.recentProgress:
        if "model_calls" in progress.observedMetrics:
            log_failures(progress.observedMetrics["model_calls"], path)
    return spark.read.schema(stream_df.schema).parquet(path).drop(CALL_ERROR)


def for_each_batch(
    stream_df: DataFrame, output: JobOutput, handler: Callable[[DataFrame], object]
) -> None:
    """Call ``handler`` on every micro-batch. It must be idempotent, as a restart can replay a batch.

    If no file has arrived yet, ``handler`` is called with an empty batch so that its tables are created.
    """
    spark = stream_df.sparkSession
    _run_query(
        spark,
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: handler(batch_df)
        ),
        output,
    )
    if not Folder(spark, output.path("progress/commits")).names():
        handler(spark.createDataFrame([], stream_df.schema))


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, output: JobOutput
) -> StreamingQuery:
    interval = spark.conf.get(INTERVAL_CONF_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", output.path("progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
