"""Jobs that route tutoring questions to subject prompts and report on routing traffic and accuracy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmill.models.chat import ChatModel
from promptmill.models.offline import DIGEST_MODEL, digest_router
from promptmill.models.tokenizers import WORD_TOKENIZER, Tokenizer
from promptmill.operators.generation import routing
from promptmill.operators.generation.inference import CALL_ERROR, store_replies
from promptmill.operators.generation.routing import PASSTHROUGH_TEMPLATE, Routes
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import read_table, repartition_small_scan

__all__ = [
    "router_prompts",
    "parse_router_replies",
    "routed_question_answering",
    "live_routed_question_answering",
    "route_traffic_report",
    "router_confusion",
]


def read_routes(spark: SparkSession, data_dir: str) -> Routes:
    """Read the route table, rejecting duplicate names before any question is read."""
    return Routes(
        read_table(
            spark,
            data_dir,
            "routes",
            "name",
            "route_no",
            "description",
            "prompt_template",
        )
    )


def router_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, build a prompt that lists the routes and asks the model to choose one."""
    questions = read_table(
        spark, data_dir, "tutor_questions", "question_id", "question"
    )
    return routing.router_prompts(
        questions, "question", read_routes(spark, data_dir)
    ).drop("question")


def parse_router_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the selected route and the possibly reworded input from each logged router reply."""
    replies = (
        _read_reply_log(spark, data_dir)
        .distinct()
        .join(_read_questions(spark, data_dir), "question_id", "left")
    )
    return routing.parse_routes(
        replies, "reply", "question", read_routes(spark, data_dir)
    ).drop("reply", "question")


def routed_question_answering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
) -> DataFrame:
    """Answer each question with the subject prompt selected in the router log, falling back to the default."""
    decisions = _read_logged_decisions(spark, data_dir, read_routes(spark, data_dir))
    return _store_answers(
        routing.answer_routed_prompts(decisions, model), JobOutput(spark, output_dir)
    )


def live_routed_question_answering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ChatModel = DIGEST_MODEL,
    router: ChatModel | None = None,
) -> DataFrame:
    """Answer each question with the subject prompt selected by calling ``router``, falling back to the default."""
    routes = read_routes(spark, data_dir)
    router = router or digest_router(routes.destinations())
    answered = routing.route_and_answer(
        _read_questions(spark, data_dir), "question", routes, model, router
    )
    return _store_answers(answered, JobOutput(spark, output_dir))


def route_traffic_report(
    spark: SparkSession, data_dir: str, *, tokenizer: Tokenizer = WORD_TOKENIZER
) -> DataFrame:
    """Count questions, reworded questions and prompt tokens by UTC day, route and status."""
    decisions = _read_logged_decisions(
        spark, data_dir, read_routes(spark, data_dir), "asked_at"
    )
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("asked_at") / 86_400).cast("int")
    )
    with_token_counts = decisions.withColumn(
        "n_tokens", F.zeroifnull(tokenizer.count(F.col("prompt")))
    )
    return with_token_counts.groupBy(utc_day.alias("day"), "route", "route_status").agg(
        F.count("*").alias("n_questions"),
        F.count_if(F.col("input_used") != F.col("question")).alias("n_reworded"),
        F.sum("n_tokens").alias("prompt_tokens"),
    )


def router_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the model's routes against the manual labels."""
    decisions = _read_logged_decisions(
        spark, data_dir, read_routes(spark, data_dir), "route_label"
    )
    confusion_counts = (
        decisions.dropna(subset=["route_label"])
        .groupBy("route_label", "route")
        .agg(
            F.count("*").alias("n_questions"),
            F.count_if(F.col("route_status").isin("unknown", "invalid")).alias(
                "n_fallbacks"
            ),
        )
    )
    label_total = F.sum("n_questions").over(Window.partitionBy("route_label"))
    return confusion_counts.withColumn(
        "label_share", F.col("n_questions") / label_total
    )


def _read_questions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_small_scan(
        read_table(
            spark,
            data_dir,
            "tutor_questions",
            "question_id",
            "question",
            *extra_columns,
        )
    )


def _read_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "router_replies", "question_id", "attempt", "reply"
    )


def _read_logged_decisions(
    spark: SparkSession, data_dir: str, routes: Routes, *extra_columns: str
) -> DataFrame:
    questions = _read_questions(spark, data_dir, *extra_columns)
    reply_log = _read_reply_log(spark, data_dir)
    return routing.classify_routes_from_log(
        questions, "question_id", "question", routes, reply_log, PASSTHROUGH_TEMPLATE
    )


def _store_answers(answered: DataFrame, output: JobOutput) -> DataFrame:
    answers = answered.select(
        "question_id",
        "route_status",
        "route",
        "input_used",
        "prompt",
        "answer",
        CALL_ERROR,
    )
    return store_replies(answers, output.table("answers"))
