"""Helpers that build small DataFrames for the corpus tests. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for intermediate and output columns, plus some that need special quoting.
CONFLICTING_COLUMNS = (
    "_fields _row _own _found _verdict row first root columns fingerprint kept lines document findings matches ids "
    "bundle turns part id vector leaves a.b `c`"
).split()


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuvw", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
