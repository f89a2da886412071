"""LLM chain jobs over products, reviews and support tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.text import concat_ordered
from promptmill.models.chat import ChatModel
from promptmill.models.offline import DIGEST_MODEL
from promptmill.operators.corpus.chunking import ChunkingConfig, chunk_documents
from promptmill.operators.corpus.documents import load_documents
from promptmill.operators.corpus.sampling import sample_rows
from promptmill.operators.generation.chains import (
    Step,
    run_linear_chain,
    run_named_chain,
    trace_chain,
)
from promptmill.operators.generation.inference import (
    CALL_ERROR,
    generate,
    store_replies,
)
from promptmill.operators.generation.prompts import render_prompts
from promptmill.operators.generation.summaries import (
    tree_summarize,
    summarize_documents,
)
from promptmill.operators.generation.text_tasks import (
    TRANSLATE_TEMPLATE,
    detect_language,
    draft_followup,
    build_followup_steps,
    summarize,
)
from promptmill.operators.hot_keys import repartition_for_compute
from promptmill.plans.corpus import read_review_texts
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "company_name_suggestions",
    "company_profile_chain",
    "review_followup_chain",
    "random_review_followup",
    "summarize_reviews",
    "product_review_digest",
    "ticket_followups",
]

SUGGEST_NAME_TEMPLATE = (
    "Suggest one name, and nothing else, for a company that makes {product}"
)
NAME_COMPANY_TEMPLATE = "Name a company that makes {product}"
DESCRIBE_COMPANY_TEMPLATE = "Describe this company in 20 words: {company_name}"


def company_name_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Generate a company name for every reviewed product, with one model call per product."""
    suggestions = generate(
        render_prompts(_read_products(spark, data_dir), SUGGEST_NAME_TEMPLATE),
        "prompt",
        model,
        "company_name",
    )
    return store_replies(
        suggestions, JobOutput(spark, output_dir).table("company_names")
    )


def company_profile_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Generate a company name for every product, then a description of that company."""
    steps = [
        Step(NAME_COMPANY_TEMPLATE, model, "company_name"),
        Step(DESCRIBE_COMPANY_TEMPLATE, model, "description"),
    ]
    chain_output = run_linear_chain(
        _read_products(spark, data_dir), "product", steps, keep_intermediate=True
    )
    profiles = chain_output.select("product", "company_name", "description", CALL_ERROR)
    return store_replies(
        profiles, JobOutput(spark, output_dir).table("company_profiles")
    )


def review_followup_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    language: str = "Spanish",
) -> DataFrame:
    """Translate each review to ``language`` and back to English, summarize it and draft a follow-up in ``language``."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "review")
    )
    output_cols = ["translated_review", "english_review", "summary", "followup_message"]
    followups = run_named_chain(
        reviews,
        _build_translated_followup_steps(model, language),
        ["review"],
        output_cols,
    )
    return store_replies(
        followups.drop("review"), JobOutput(spark, output_dir).table("followups")
    )


def random_review_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    language: str = "Spanish",
    seed: int = 42,
) -> DataFrame:
    """Spot-check the follow-up chain on one sampled review, returning every prompt and reply."""
    sample = sample_rows(
        read_table(spark, data_dir, "reviews", "review_id", "review"),
        "review_id",
        1,
        seed,
    )
    trace = trace_chain(
        sample, _build_translated_followup_steps(model, language), ["review"]
    )
    steps = trace.select(
        "step_no", "review_id", "output_name", "prompt", "reply", CALL_ERROR
    )
    return store_replies(steps, JobOutput(spark, output_dir).table("trace"))


def summarize_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Summarize each review in one sentence, chunking it first if it is too long for one prompt."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "review")
    )
    summaries = summarize_documents(
        load_documents(reviews, "review_id", "review"), model, chunking
    )
    table = JobOutput(spark, output_dir).table("summaries")
    return store_replies(summaries.withColumnRenamed("doc_id", "review_id"), table)


def product_review_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    fan_in: int = 8,
) -> DataFrame:
    """Reduce each product's reviews to one summary, combining up to ``fan_in`` texts per prompt."""
    chunks = chunk_documents(read_review_texts(spark, data_dir, "product_id"))
    digests = tree_summarize(
        chunks, ["product_id"], ["review_id", "chunk_no"], "page_content", model, fan_in
    ).select(
        "product_id",
        F.col("n_texts").alias("n_chunks"),
        F.col("n_levels").alias("n_rounds"),
        "n_calls",
        F.col("summary").alias("digest"),
        CALL_ERROR,
    )
    return store_replies(digests, JobOutput(spark, output_dir).table("digests"))


def ticket_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Summarize each support thread and draft a follow-up in the customer's language.

    The model detects the language only if no message specifies one. Messages are first sorted and
    concatenated per hour, which spreads the work for a very long thread across tasks.
    """
    columns = ["ticket_id", "sent_at", "message_id", "wanted_language", "text"]
    messages = read_table(spark, data_dir, "support_messages", *columns).distinct()
    hour = F.floor(F.unix_seconds("sent_at") / 3600).alias("hour")
    language_preference = F.when(
        F.col("wanted_language").isNotNull(), F.struct("place", "wanted_language")
    )
    hourly_messages = (
        messages.withColumn("place", F.struct("sent_at", "message_id"))
        .groupBy("ticket_id", hour)
        .agg(
            concat_ordered("text", "place", "\n\n").alias("text"),
            F.max(language_preference).alias("stated"),
        )
    )
    threads = (
        repartition_for_compute(hourly_messages, ["ticket_id"])
        .groupBy("ticket_id")
        .agg(
            concat_ordered("text", "hour", "\n\n").alias("text"),
            F.max("stated")["wanted_language"].alias("recorded"),
        )
    )

    step_model = model.shared_by(3)
    summaries = summarize(threads, "text", step_model)
    with_language = detect_language(summaries, "text", step_model, known_col="recorded")
    followups = draft_followup(with_language, "summary", "language", step_model)
    drafts = followups.select(
        "ticket_id", "summary", "language", "followup_message", CALL_ERROR
    )
    return store_replies(drafts, JobOutput(spark, output_dir).table("followups"))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    products = (
        read_table(spark, data_dir, "reviews", "title")
        .dropna()
        .distinct()
        .toDF("product")
    )
    return repartition_for_compute(products, ["product"])


def _build_translated_followup_steps(model: ChatModel, language: str) -> list[Step]:
    translation = Step(
        TRANSLATE_TEMPLATE,
        model,
        "translated_review",
        {"text": "review"},
        {"language": language},
    )
    return [translation, *build_followup_steps("translated_review", model)]
