"""Join a stream of questions with the stream of their router replies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.operators.generation.routing import Routes, parse_routes
from promptmill.operators.hot_keys import first_per_key
from promptmill.sources.stored import JobOutput
from promptmill.streaming.lookups import BatchKeys
from promptmill.streaming.sinks import for_each_batch


def stream_decisions(
    questions: DataFrame,
    replies: DataFrame,
    routes: Routes,
    timeout: timedelta,
    output: JobOutput,
) -> DataFrame:
    """Upsert one routing decision per question, using the lowest ``attempt`` received within ``timeout``.

    Questions with no such reply get the status ``"timeout"``. Both streams are appended to tables, and each
    micro-batch recomputes the decisions for its question IDs. The stream is therefore stateless, matches
    arbitrarily late rows and does not depend on processing time.
    """
    questions_table = output.table("questions")
    replies_table = output.table("replies")
    decisions_table = output.table("decisions", key=["question_id"])
    within_timeout = F.col("received_at").between(
        F.col("asked_at"), F.col("asked_at") + F.lit(timeout)
    )
    status = F.when(F.col("attempt").isNull(), "timeout").otherwise(
        F.col("route_status")
    )

    def process_batch(batch: DataFrame) -> None:
        questions_table.add(batch.filter("is_question").select(questions.columns))
        replies_table.add(batch.dropna(subset=["reply"]).select(replies.columns))
        batch_keys = BatchKeys(batch, "question_id")
        candidates = (
            batch_keys.rows_in(replies_table.read())
            .distinct()
            .withColumnRenamed("question_id", "answers")
        )
        joined = batch_keys.rows_in(questions_table.read()).join(
            candidates, F.expr("answers = question_id") & within_timeout, "left"
        )
        routed = parse_routes(
            first_per_key(joined, ["question_id"], ["attempt"]),
            "reply",
            "question",
            routes,
        )
        decisions_table.add(
            routed.select(
                "question_id",
                "attempt",
                status.alias("route_status"),
                "route",
                "input_used",
            )
        )

    events = questions.withColumn("is_question", F.lit(True)).unionByName(
        replies, allowMissingColumns=True
    )
    for_each_batch(events, output, process_batch)
    return decisions_table.read()
