"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.functions.columns import require_columns
from promptmill.sources.storage import checkpoint

# Streams cannot infer a schema from files that have not arrived yet.
STREAM_SCHEMAS = {
    "reviews": (
        "review_id bigint, product_id bigint, title string, brand string, review string, rating int, "
        "declared_language string, posted_at timestamp"
    ),
    "review_edits": (
        "review_id bigint, revision int, deleted boolean, title string, brand string, review string, "
        "edited_at timestamp, received_at timestamp"
    ),
    "extraction_replies": (
        "review_id bigint, attempt int, reply string, call_error string, received_at timestamp"
    ),
    "shopper_searches": (
        "search_id bigint, question string, brand string, embedding array<float>, asked_at timestamp"
    ),
    "tutor_questions": "question_id bigint, question string, route_label string, asked_at timestamp",
    "router_replies": (
        "question_id bigint, attempt int, reply string, call_error string, received_at timestamp"
    ),
    "chat_messages": (
        "conv_id bigint, turn bigint, role string, text string, sent_at timestamp, received_at timestamp"
    ),
    "chat_exchanges": "conv_id bigint, seq bigint, input string, output string, received_at timestamp",
}

BATCH_BYTES_CONF_KEY = "spark.promptmill.stream.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 1 << 30


def scan_parquet(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Read ``columns`` (default: all) from the Parquet files at ``path``, failing fast if any is missing."""
    df = spark.read.parquet(path)
    require_columns(df, columns)
    return df.select(*columns) if columns else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (default: all) from an input table."""
    return scan_parquet(spark, f"{data_dir}/{name}.parquet", *columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` from an input table as a file stream.

    A backlog is processed in micro-batches of at most ``spark.promptmill.stream.maxBytesPerTrigger``.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_CONF_KEY, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A plain path must be a directory; a glob with one alternative also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}").select(*columns)


def repartition_small_scan(df: DataFrame, *, reread: bool = False) -> DataFrame:
    """Repartition a small scan across all cores by the ID in its first column, before expensive per-row work.

    The scan is returned unchanged if it has more partitions than cores, or enough files and partitions to use
    most cores. With ``reread``, the repartitioned rows are checkpointed so that multiple passes share one shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > n_cores or 2 * min(n_partitions, len(df.inputFiles())) > n_cores:
        return df
    repartitioned = df.repartition(n_cores, df.columns[0])
    return checkpoint(repartitioned) if reread else repartitioned
