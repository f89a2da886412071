"""Idempotent streaming upserts into a table with one current row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptmill.operators.generation.extraction import parse_structured
from promptmill.operators.hot_keys import first_per_key
from promptmill.sources.storage import checkpoint
from promptmill.sources.stored import StoredTable


class FactTable:
    """Stores the fields of the lowest parseable ``attempt`` per ID and quarantines unparseable replies.

    Each table's merge rule resolves conflicts on read, so a batch is written without reading either
    table and the stream is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        quarantine_path: str,
        id_col: str,
        schema: StructType,
    ):
        self._id_col, self._schema = id_col, schema
        self._facts = StoredTable(spark, path, key=[id_col], prefer=["attempt ASC"])
        self._quarantine = StoredTable(spark, quarantine_path, key=[id_col, "attempt"])

    def merge(self, replies: DataFrame) -> None:
        """Parse a batch of replies once and upsert the results into the fact and quarantine tables."""
        deduplicated = replies.select(self._id_col, "attempt", "reply").distinct()
        parsed = checkpoint(parse_structured(deduplicated, "reply", self._schema))
        has_parse_error = F.col("parse_error").isNotNull()
        self._quarantine.add(
            parsed.filter(has_parse_error).drop(*self._schema.fieldNames())
        )
        valid_rows = parsed.filter(~has_parse_error).drop("reply", "parse_error")
        self._facts.add(first_per_key(valid_rows, [self._id_col], ["attempt"]))

    def read(self) -> DataFrame:
        return self._facts.read()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated unparseable replies, each with its ``parse_error``."""
        return self._quarantine.read()
