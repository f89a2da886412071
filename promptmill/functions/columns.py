"""Column name helpers. Validation fails while the query plan is built, before any rows are processed."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if ``df`` is missing any of the columns. Matching is case-insensitive, as in Spark."""
    existing = {column.lower() for column in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise ValueError(f"Unknown columns {missing}; the input has {df.columns}")


def require_new_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if a name is duplicated or conflicts with a column of ``df`` (case-insensitive)."""
    names = list(names)
    name_counts = Counter(name.lower() for name in [*df.columns, *names])
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise ValueError(f"Columns {duplicates} are named twice")


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row, single-partition DataFrame from named literals."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
