"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside an array lambda for every element, which makes processing
    long texts quadratic. Binding it to a lambda argument turns each use into a lookup.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def collect_training_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` rows, sampled and ordered by hash so the result is independent of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows).collect()
