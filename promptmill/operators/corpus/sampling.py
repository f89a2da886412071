"""Deterministic sampling. Each task keeps only its local top-N rows, which avoids a global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def limit_rows(df: DataFrame, id_col: str, n: int, offset: int = 0) -> DataFrame:
    """Return the first ``n`` rows in id order, after skipping ``offset`` rows."""
    return df.orderBy(id_col).offset(offset).limit(n)


def sample_rows(df: DataFrame, id_col: str, n: int = 1, seed: int = 42) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, numbered from 1 in ``draw_no``.

    The sample depends only on the seed and the ids, and a smaller sample is a prefix of a larger one.
    """
    sort_key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    sampled = df.withColumn("_lot", sort_key).orderBy("_lot", id_col).limit(n)
    return sampled.withColumn(
        "draw_no", F.row_number().over(Window.orderBy("_lot", id_col))
    ).drop("_lot")
