"""Jobs that run each corpus operator on its full input table, replacing large outputs with digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.llm.chat.formatting import format_conversations
from promptmill.llm.chat.layouts import to_json_record
from promptmill.llm.dedup.simhash import find_near_duplicate_groups
from promptmill.llm.filtering.licenses import scan_licenses
from promptmill.llm.filtering.quality import assess_quality
from promptmill.llm.neighbours.search import find_nearest_neighbours
from promptmill.llm.sensitive import personal_patterns, secrets
from promptmill.llm.sensitive.detection import scan
from promptmill.llm.sensitive.personal_data import default_personal_data_detector
from promptmill.llm.tokens.bpe import encode_and_decode, count_ids
from promptmill.llm.tokens.packing import pack_documents
from promptmill.llm.tokens.vocabulary import load_vocabulary
from promptmill.llm.webpages.extraction import extract_main_text
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "page_texts",
    "quality_verdicts",
    "near_duplicates",
    "document_licenses",
    "secret_findings",
    "personal_data_findings",
    "embedding_neighbours",
    "formatted_conversations",
    "token_round_trips",
    "packed_pieces",
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, boilerplate counts and a pass/fail result for each document."""
    documents = _read_documents(spark, data_dir, "source")
    return assess_quality(documents).drop("text", "source", "clean_text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document, strongest match first."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.array_join("matches.license", ",").alias("licenses"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, tokens and keys in each document, without exposing their values."""
    return _build_span_report(
        scan(_read_documents(spark, data_dir), secrets.default_secret_detector()),
        secrets.RULE_KINDS,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal data (PII) in each document, without exposing the values."""
    scanned = scan(_read_documents(spark, data_dir), default_personal_data_detector())
    return _build_span_report(scanned, personal_patterns.RULE_KINDS)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is a multiple of ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_step == 0), embeddings, k
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and mark the spans to train on."""
    return format_conversations(read_conversation_records(spark, data_dir))


def token_round_trips(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison with another tokenizer."""
    return encode_and_decode(
        _read_documents(spark, data_dir), load_vocabulary(vocabulary_path)
    ).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), load_vocabulary(vocabulary_path)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def read_conversation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table as the JSON records that ``format_conversations`` expects."""
    conversations = read_table(spark, data_dir, "conversations")
    return conversations.select(
        "conv_id", "turn", to_json_record("role", "text").alias("record")
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents", "doc_id", "text", *more_columns)
    )


def _build_span_report(scanned: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of rule-based findings (stable across retraining), plus the spans of all findings."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(rule_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_findings = F.filter("findings", lambda finding: finding["by_rule"])
    digest = F.sha2(format_spans(rule_findings), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_findings, rule_kinds),
        digest,
        format_spans(F.col("findings")).alias("spans"),
    )
