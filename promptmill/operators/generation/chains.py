"""LLM chains. Each step adds a column, and the whole chain runs in a single pass without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.columns import require_columns, require_new_columns
from promptmill.functions.templates import render, get_placeholders
from promptmill.models.chat import DEFAULT_TEMPERATURE, ChatModel
from promptmill.operators.generation.inference import generate


@dataclass(frozen=True)
class Step:
    """A chain step: a prompt template, the model to call, and the output column for the reply.

    Each placeholder is filled from the column of the same name, unless ``columns`` maps it to another
    column or ``constants`` gives it a fixed value.
    """

    template: str
    model: ChatModel
    output: str
    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    temperature: float = DEFAULT_TEMPERATURE
    max_tokens: int | None = None

    @property
    def inputs(self) -> dict[str, str]:
        """Mapping from each non-constant placeholder to its source column."""
        return {
            name: self.columns.get(name, name)
            for name in get_placeholders(self.template)
            if name not in self.constants
        }

    @property
    def prompt_col(self) -> str:
        return f"{self.output}_prompt"


def run_named_chain(
    df: DataFrame,
    steps: Sequence[Step],
    inputs: Sequence[str],
    outputs: Sequence[str],
    keep_intermediate: bool = False,
) -> DataFrame:
    """Run steps that reference ``inputs`` and earlier step outputs by name, and add the ``outputs`` columns.

    Dependencies are validated before any model call. A step with a null or failed input skips the call and
    returns null. ``keep_intermediate`` keeps every reply, and every prompt as ``<output>_prompt``.
    """
    _validate_chain(df, steps, inputs, outputs)
    for step in steps:
        values = {
            placeholder: F.col(column) for placeholder, column in step.inputs.items()
        }
        df = df.withColumn(
            step.prompt_col, render(step.template, {**values, **step.constants})
        )
        model = step.model.shared_by(sum(other.model == step.model for other in steps))
        options = {"temperature": step.temperature, "max_tokens": step.max_tokens}
        df = generate(df, step.prompt_col, model, step.output, **options)
        if not keep_intermediate:
            df = df.drop(step.prompt_col)
    if keep_intermediate:
        return df
    output_cols = {name.lower() for name in outputs}
    return df.drop(
        *(step.output for step in steps if step.output.lower() not in output_cols)
    )


def run_linear_chain(
    df: DataFrame,
    input_col: str,
    steps: Sequence[Step],
    keep_intermediate: bool = False,
) -> DataFrame:
    """Pass each step's reply to the next step's only placeholder, regardless of name, and add the final reply."""
    linked_steps, source_col = [], input_col
    for step in steps:
        if len(step.inputs) != 1:
            raise ValueError(
                f"Step {step.output!r} needs exactly one slot, but has {list(step.inputs)}"
            )
        linked_steps.append(
            replace(step, columns=dict.fromkeys(step.inputs, source_col))
        )
        source_col = step.output
    return run_named_chain(
        df, linked_steps, [input_col], [source_col], keep_intermediate
    )


def trace_chain(
    df: DataFrame, steps: Sequence[Step], inputs: Sequence[str]
) -> DataFrame:
    """Run a chain and return one row per input row and step: ``step_no``, ``output_name``, ``prompt``, ``reply``."""
    trace_structs = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step.output).alias("output_name"),
            F.col(step.prompt_col).alias("prompt"),
            F.col(step.output).alias("reply"),
        )
        for step_no, step in enumerate(steps, start=1)
    ]
    traced_df = run_named_chain(
        df, steps, inputs, [], keep_intermediate=True
    ).withColumn("_trace", F.array(trace_structs))
    step_cols = [name for step in steps for name in (step.prompt_col, step.output)]
    return traced_df.drop(*step_cols).select("*", F.inline("_trace")).drop("_trace")


def _validate_chain(
    df: DataFrame, steps: Sequence[Step], inputs: Sequence[str], outputs: Sequence[str]
):
    require_columns(df, inputs)
    require_new_columns(
        df, [name for step in steps for name in (step.output, step.prompt_col)]
    )
    available_cols = {name.lower() for name in inputs}
    for step in steps:
        missing_cols = [
            column
            for column in step.inputs.values()
            if column.lower() not in available_cols
        ]
        if missing_cols:
            raise ValueError(
                f"Step {step.output!r} reads {missing_cols}, which no input or earlier step gives"
            )
        available_cols.add(step.output.lower())
    missing_cols = [name for name in outputs if name.lower() not in available_cols]
    if missing_cols:
        raise ValueError(f"No step gives the outputs {missing_cols}")
