"""Prompts and chat requests for every row of a table, built without leaving the JVM."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.columns import require_columns
from promptmill.functions.templates import render, get_placeholders


def build_prompt_column(
    frame: DataFrame, template: str, values: Mapping[str, object] | None = None
) -> Column:
    """``template`` filled from ``values`` (columns or constants) and otherwise from ``frame``'s columns."""
    values = values or {}
    require_columns(
        frame, [name for name in get_placeholders(template) if name not in values]
    )
    return render(template, values)


def render_prompts(
    frame: DataFrame,
    template: str,
    values: Mapping[str, object] | None = None,
    output_col: str = "prompt",
) -> DataFrame:
    """Add each row's prompt; it is null if any of its values is."""
    return frame.withColumn(output_col, build_prompt_column(frame, template, values))


def build_requests(
    frame: DataFrame,
    prompt_col: str,
    max_tokens: int | None = None,
    temperature: float | None = None,
    reshape: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``request``: each prompt as the JSON of a chat request with one user message; null for null.

    ``reshape`` receives the request as a struct and returns the struct or map to send instead.
    """
    prompt = F.col(prompt_col)
    message = F.struct(F.lit("user").alias("role"), prompt.alias("content"))
    options = {"max_tokens": max_tokens, "temperature": temperature}
    given = [
        F.lit(value).alias(name) for name, value in options.items() if value is not None
    ]
    request = F.struct(F.array(message).alias("messages"), *given)
    body = F.to_json(reshape(request) if reshape else request)
    return frame.withColumn("request", F.when(prompt.isNotNull(), body))


def write_requests(requests: DataFrame, id_col: str, path: str) -> None:
    """Write the non-null requests to a new folder as JSON lines of ``{<id_col>: ..., "request": {...}}``."""
    id_member = F.regexp_replace(F.to_json(F.struct(id_col)), r"\}\z", "")
    line = F.concat(id_member, F.lit(',"request":'), "request", F.lit("}"))
    requests.filter(F.col("request").isNotNull()).select(line).write.text(path)
