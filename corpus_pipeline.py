"""Pipeline from raw documents to packed training sequences: quality filtering, near-dedup, PII redaction, packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema and keep ``n_chars`` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.llm.dedup.simhash import drop_near_duplicates
from promptmill.llm.filtering.quality import filter_by_quality
from promptmill.llm.sensitive.detection import redact
from promptmill.llm.sensitive.personal_data import default_personal_data_detector
from promptmill.llm.tokens.packing import pack_documents
from promptmill.llm.tokens.vocabulary import load_vocabulary
from promptmill.sources.stored import JobOutput, StoredTable
from promptmill.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive and boilerplate-heavy texts.

    Duplicate rows are treated identically.
    """
    return _with_char_count(filter_by_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. All rows are preserved, and null texts become empty strings."""
    return _with_char_count(redact(docs, default_personal_data_detector()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their token ids.

    A null text produces only an EOS token.
    """
    return pack_documents(docs, load_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the final output.

    Each stage's output is written as Parquet under ``output_dir`` (default: the shared directory) and read back.
    Rerunning with the same ``output_dir`` resumes after the last completed stage. Outputs built from a
    different ``sf_dir`` are rejected.
    """
    output = JobOutput(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = StoredTable(spark, output.path_for_source(name, sf_dir))
        docs = (
            stage_table.read()
            if stage_table.exists()
            else stage_table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
