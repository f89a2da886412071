"""Jobs for prompt rendering, chat request building and single-step inference."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.models.chat import DEFAULT_TEMPERATURE, ChatModel
from promptmill.models.offline import DIGEST_MODEL, UNRELIABLE_DIGEST_MODEL
from promptmill.operators.generation import prompts
from promptmill.operators.generation.inference import (
    CALL_ERROR,
    generate,
    store_replies,
)
from promptmill.operators.generation.text_tasks import (
    detect_language,
    restyle,
    translate,
)
from promptmill.operators.hot_keys import repartition_for_compute
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "render_prompts",
    "build_chat_requests",
    "generate_with_retries",
    "restyle_support_messages",
    "translate_agent_messages",
    "detect_review_languages",
]

log = logging.getLogger(__name__)

THANK_BUYER_TEMPLATE = (
    'In {style}, thank the buyer of {title} for {rating} stars as {{"reply": "..."}}.\n'
    "Review of {title}: {review}"
)
CUSTOMER_STYLE = "calm, respectful American English"
AGENT_STYLE = "polite pirate English"


def render_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str = THANK_BUYER_TEMPLATE,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Render ``template`` for each review, filling placeholders from ``constants`` or the review columns."""
    constants = {"style": "a warm tone"} if constants is None else constants
    rendered = prompts.render_prompts(
        read_table(spark, data_dir, "reviews"), template, constants
    )
    return rendered.select("review_id", "prompt")


def build_chat_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_tokens: int = 128,
    reshape: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Build one chat request per question and write them as JSON Lines to a new directory under ``requests``."""
    questions = read_table(
        spark, data_dir, "tutor_questions", "question_id", "question"
    )
    requests = prompts.build_requests(
        questions, "question", max_tokens, reshape=reshape
    ).drop("question")
    requests_dir = JobOutput(spark, output_dir).path(f"requests/{uuid4().hex}")
    prompts.write_requests(requests, "question_id", requests_dir)
    log.info("Wrote the requests to %s", requests_dir)
    return requests


def generate_with_retries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = UNRELIABLE_DIGEST_MODEL,
    temperature: float = DEFAULT_TEMPERATURE,
    max_tokens: int | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Send each question to an unreliable model with retries, recording the attempt count and any permanent failure.

    With ``stop_on_failure``, the first permanent failure aborts the job instead.
    """
    model = replace(model, stop_on_failure=True) if stop_on_failure else model
    questions = repartition_small_scan(
        read_table(spark, data_dir, "tutor_questions", "question_id", "question")
    )
    options = {
        "temperature": temperature,
        "max_tokens": max_tokens,
        "attempts_col": "attempts",
    }
    replies = generate(questions, "question", model, "content", **options).drop(
        "question"
    )
    flagged = replies.withColumns(
        {"failed": F.col(CALL_ERROR).isNotNull(), "error": F.col(CALL_ERROR)}
    )
    return store_replies(flagged, JobOutput(spark, output_dir).table("replies"))


def restyle_support_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Rewrite customer messages in ``CUSTOMER_STYLE`` and agent replies in ``AGENT_STYLE`` with one template."""
    messages = read_table(
        spark, data_dir, "support_messages", "message_id", "sender", "text"
    )
    style = F.when(F.col("sender") == "customer", CUSTOMER_STYLE).when(
        F.col("sender") == "agent", AGENT_STYLE
    )
    restyled = restyle(
        _deduplicate_messages(messages).withColumn("style", style),
        "text",
        F.col("style"),
        model,
    )
    return store_replies(
        restyled.drop("sender", "text"), JobOutput(spark, output_dir).table("restyled")
    )


def translate_agent_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Translate each agent reply into the customer's requested language."""
    messages = read_table(
        spark,
        data_dir,
        "support_messages",
        "message_id",
        "sender",
        "wanted_language",
        "text",
    )
    replies = messages.filter(F.col("sender") == "agent").withColumnRenamed(
        "wanted_language", "language"
    )
    translated = translate(
        _deduplicate_messages(replies.drop("sender")), "text", F.col("language"), model
    )
    return store_replies(
        translated.drop("text"), JobOutput(spark, output_dir).table("translations")
    )


def detect_review_languages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Return each review's declared language, falling back to the language detected by the model."""
    reviews = repartition_small_scan(
        read_table(
            spark, data_dir, "reviews", "review_id", "declared_language", "review"
        )
    )
    reviews_with_language = detect_language(
        reviews, "review", model, known_col="declared_language"
    )
    languages = reviews_with_language.select(
        "review_id",
        "language",
        F.col("declared_language").isNotNull().alias("was_declared"),
        CALL_ERROR,
    )
    return store_replies(languages, JobOutput(spark, output_dir).table("languages"))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return repartition_for_compute(messages.distinct(), ["message_id"])
