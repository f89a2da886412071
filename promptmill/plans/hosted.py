"""Batch jobs that run tables through hosted services, respecting their rate and batch size limits.

Services are configured by the session's ``spark.promptmill.chat.*`` and ``spark.promptmill.embedding.*``
settings. If no URL is set, the job warns and does a dry run with the offline models.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.columns import union_by_name
from promptmill.functions.templates import render
from promptmill.models.chat import ChatModel
from promptmill.models.embedders import Embedder
from promptmill.models.hosted import (
    RequestHook,
    configured_chat_model,
    get_configured_embedder,
)
from promptmill.models.offline import HASHING_EMBEDDER, echo_endpoint
from promptmill.operators.generation.inference import (
    CALL_ERROR,
    generate_from_template,
    store_replies,
)
from promptmill.operators.generation.resumable import ReplyTable
from promptmill.operators.generation.text_tasks import (
    RESTYLE_TEMPLATE,
    SUMMARIZE_TEMPLATE,
    TRANSLATE_TEMPLATE,
)
from promptmill.operators.retrieval.answering import (
    ANSWER_TEMPLATE,
    ANSWER_MAX_TOKENS,
    retrieve_context,
)
from promptmill.operators.retrieval.search import DEFAULT_K
from promptmill.plans.prompting import CUSTOMER_STYLE
from promptmill.plans.text_search import review_index, search_standing_questions
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "hosted_model_generation",
    "hosted_embedding_index",
    "answer_through_request_hook",
]


def hosted_model_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Summarize reviews, restyle customer messages, translate agent replies and answer tutoring questions.

    All four tasks share one inference step, so their combined requests stay within the rate limit.
    Rerunning with the same ``output_dir`` sends only the prompts this model has not answered yet.
    """
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "review")
    )
    messages = read_table(
        spark,
        data_dir,
        "support_messages",
        "message_id",
        "sender",
        "wanted_language",
        "text",
    )
    customer_messages, agent_messages = (
        messages.filter(F.col("sender") == sender).distinct()
        for sender in ("customer", "agent")
    )
    questions = read_table(
        spark, data_dir, "tutor_questions", "question_id", "question"
    )
    tasks = [
        _build_task_prompts(
            "summarize",
            reviews,
            "review_id",
            render(SUMMARIZE_TEMPLATE, {"text": F.col("review")}),
        ),
        _build_task_prompts(
            "restyle",
            customer_messages,
            "message_id",
            render(RESTYLE_TEMPLATE, {"style": CUSTOMER_STYLE}),
        ),
        _build_task_prompts(
            "translate",
            agent_messages,
            "message_id",
            render(TRANSLATE_TEMPLATE, {"language": F.col("wanted_language")}),
        ),
        _build_task_prompts("answer", questions, "question_id", F.col("question")),
    ]
    reply_table = ReplyTable(
        spark, JobOutput(spark, output_dir).path("replies"), ["task", "item_id"]
    )
    prompts = union_by_name(tasks)
    reply_table.resume(prompts, model or configured_chat_model(spark), n_batches)
    return reply_table.read().select("task", "item_id", "reply", "call_error")


def hosted_embedding_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Build the review index once with the embedding service, and search it for each saved question."""
    embedder = embedder or get_configured_embedder(spark)
    return search_standing_questions(
        spark, data_dir, JobOutput(spark, output_dir), embedder, k
    )


def capped_messages_only(body: dict) -> dict:
    """Rewrite a request body for services that require ``max_tokens`` and reject all other options."""
    return {"messages": body["messages"], "max_tokens": ANSWER_MAX_TOKENS}


def answer_through_request_hook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hook: RequestHook = capped_messages_only,
    embedder: Embedder = HASHING_EMBEDDER,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Answer the saved questions with a chat service that needs each request rewritten by ``hook``."""
    output = JobOutput(spark, output_dir)
    questions = read_table(spark, data_dir, "review_questions", "query_id", "question")
    index = review_index(spark, data_dir, output, embedder).vectors()
    contexts = retrieve_context(questions, ["query_id"], "question", index, embedder, k)
    answered = generate_from_template(
        contexts,
        ANSWER_TEMPLATE,
        configured_chat_model(spark, hook, echo_endpoint),
        "answer",
    )
    answers = answered.select(
        "query_id",
        F.col("sources.review_id").alias("source_review_ids"),
        "answer",
        CALL_ERROR,
    )
    return store_replies(answers, output.table("answers"))


def _build_task_prompts(
    task_name: str, df: DataFrame, id_col: str, prompt: Column
) -> DataFrame:
    return df.select(
        F.lit(task_name).alias("task"),
        F.col(id_col).alias("item_id"),
        prompt.alias("prompt"),
    )
