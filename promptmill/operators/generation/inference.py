"""Row-wise LLM inference.

Calls run on the executors, with one connection per task and no shuffle. A failed call produces a null
output and records its error in the row's ``call_error`` column, which all steps share.

Calls cost money, and Spark repeats them whenever a DataFrame is recomputed. Filter before a model step,
skip a row by setting its prompt to null, and materialize the result with ``store_replies`` before reusing it.
"""

import logging
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from promptmill.models.chat import DEFAULT_TEMPERATURE, ChatModel, ChatSession
from promptmill.operators.generation.prompts import build_prompt_column
from promptmill.sources.stored import StoredTable

log = logging.getLogger(__name__)

CALL_ERROR = "call_error"

_RESULT_TYPE = pa.struct(
    [("content", pa.string()), ("attempts", pa.int32()), ("error", pa.string())]
)


def generate(
    frame: DataFrame,
    prompt: Column | str,
    model: ChatModel,
    output_col: str = "reply",
    *,
    temperature: float = DEFAULT_TEMPERATURE,
    max_tokens: int | None = None,
    attempts_col: str | None = None,
    n_prior_requests: int = 0,
) -> DataFrame:
    """Add the model's reply to each row's prompt, and optionally the number of attempts."""
    task_model = model.per_task(frame.sparkSession)

    @F.arrow_udf("content string, attempts int, error string")
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        session = ChatSession(task_model, temperature, max_tokens, n_prior_requests)
        for prompts in batches:
            yield pa.array(session.ask_all(prompts.to_pylist()), _RESULT_TYPE)

    # Mark the UDF nondeterministic, or the optimizer may evaluate it once per reference to its result.
    result_df = frame.withColumn("_outcome", call_model.asNondeterministic()(prompt))
    error = F.concat(F.lit(f"{output_col}: "), F.col("_outcome.error"))
    if CALL_ERROR in frame.columns:
        error = F.nullif(F.concat_ws("; ", CALL_ERROR, error), F.lit(""))
    new_cols = {output_col: F.col("_outcome.content"), CALL_ERROR: error}
    if attempts_col:
        new_cols[attempts_col] = F.col("_outcome.attempts")
    return result_df.withColumns(new_cols).drop("_outcome")


def generate_from_template(
    frame: DataFrame,
    template: str,
    model: ChatModel,
    output_col: str,
    values: Mapping[str, object] | None = None,
    *,
    temperature: float = DEFAULT_TEMPERATURE,
    max_tokens: int | None = None,
) -> DataFrame:
    """Render ``template`` for each row, as ``render_prompts`` does, and add the model's reply."""
    prompt = build_prompt_column(frame, template, values)
    return generate(
        frame, prompt, model, output_col, temperature=temperature, max_tokens=max_tokens
    )


def store_replies(
    replies_df: DataFrame, table: StoredTable, *, add: bool = False
) -> DataFrame:
    """Run the model calls once, write the results to ``table``, and log the number of failed rows.

    Overwrites the table, or appends to it if ``add`` is set. Returns the rows read back from storage
    without ``call_error``; the stored table keeps that column.
    """
    observation = Observation()
    observed_df = replies_df.observe(observation, *failure_count_columns())
    stored_df = table.add(observed_df) if add else table.replace(observed_df)
    log_failures(observation.get, table.path)
    return stored_df.drop(CALL_ERROR)


def failure_count_columns() -> list[Column]:
    """Return aggregate expressions that count all rows (``rows``) and rows with a call error (``failed``)."""
    return [F.count("*").alias("rows"), F.count(CALL_ERROR).alias("failed")]


def log_failures(counts: Mapping[str, int], path: str) -> None:
    """Log a warning with the table path if the ``failure_count_columns`` metrics report any failures."""
    if counts["failed"]:
        message = "Model calls failed for %d of %d rows; see the %s column in %s"
        log.warning(message, counts["failed"], counts["rows"], CALL_ERROR, path)
