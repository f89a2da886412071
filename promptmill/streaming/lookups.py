"""Filter stored tables to the keys present in a micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.operators.hot_keys import broadcast_if_small
from promptmill.sources.storage import checkpoint_with_metrics


class BatchKeys:
    """The distinct values of a key column in one micro-batch, and their ``count``."""

    def __init__(self, batch: DataFrame, key: str):
        aggregates = {"count": F.count("*"), "low": F.min(key), "high": F.max(key)}
        distinct_keys, metrics = checkpoint_with_metrics(
            batch.select(key).distinct(), **aggregates
        )
        self.count = metrics["count"]
        self._key = key
        self._values = broadcast_if_small(distinct_keys, self.count)
        self._in_range = F.col(key).between(metrics["low"], metrics["high"])

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the batch's keys. The range predicate lets Parquet skip files with only old keys."""
        return df.filter(self._in_range).join(self._values, self._key, "left_semi")
