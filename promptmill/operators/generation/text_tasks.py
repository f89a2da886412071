"""Prebuilt model steps for common tasks on customer text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.models.chat import ChatModel
from promptmill.operators.generation.chains import Step
from promptmill.operators.generation.inference import generate_from_template

RESTYLE_TEMPLATE = "Rewrite in {style}: ```{text}```"
TRANSLATE_TEMPLATE = "Put into {language}: ```{text}```"
TRANSLATE_TO_ENGLISH_TEMPLATE = "Put into English: {text}"
SUMMARIZE_TEMPLATE = "Sum up in one sentence: {text}"
DETECT_LANGUAGE_TEMPLATE = "Name the language: {text}"
FOLLOWUP_TEMPLATE = "Write a follow-up.\nSummary: {summary}\nLanguage: {language}"


def restyle(
    df: DataFrame,
    text_col: str,
    style: str | Column,
    model: ChatModel,
    output_col: str = "restyled",
) -> DataFrame:
    """Rewrite each text in ``style``, given as a constant or a column."""
    return generate_from_template(
        df,
        RESTYLE_TEMPLATE,
        model,
        output_col,
        {"text": F.col(text_col), "style": style},
    )


def translate(
    df: DataFrame,
    text_col: str,
    language: str | Column,
    model: ChatModel,
    output_col: str = "translation",
) -> DataFrame:
    """Translate each text into ``language``, given as a constant or a column."""
    return generate_from_template(
        df,
        TRANSLATE_TEMPLATE,
        model,
        output_col,
        {"text": F.col(text_col), "language": language},
    )


def summarize(
    df: DataFrame, text_col: str, model: ChatModel, output_col: str = "summary"
) -> DataFrame:
    """Summarize each text in one sentence with a single call. Use ``summarize_documents`` for longer texts."""
    return generate_from_template(
        df, SUMMARIZE_TEMPLATE, model, output_col, {"text": F.col(text_col)}
    )


def detect_language(
    df: DataFrame,
    text_col: str,
    model: ChatModel,
    output_col: str = "language",
    known_col: str | None = None,
) -> DataFrame:
    """Detect each text's language. Rows with a non-null ``known_col`` use that value and skip the model call."""
    known_language = F.col(known_col) if known_col else F.lit(None)
    text = F.when(known_language.isNull(), F.col(text_col))
    detected_df = generate_from_template(
        df.withColumn("_known", known_language),
        DETECT_LANGUAGE_TEMPLATE,
        model,
        output_col,
        {"text": text},
    )
    return detected_df.withColumn(output_col, F.coalesce("_known", output_col)).drop(
        "_known"
    )


def draft_followup(
    df: DataFrame,
    summary_col: str,
    language_col: str,
    model: ChatModel,
    output_col: str = "followup_message",
) -> DataFrame:
    """Draft a follow-up message for each summary in the language given by ``language_col``."""
    values = {"summary": F.col(summary_col), "language": F.col(language_col)}
    return generate_from_template(df, FOLLOWUP_TEMPLATE, model, output_col, values)


def build_followup_steps(text_col: str, model: ChatModel) -> list[Step]:
    """Build the chain that replies to a review in its original language::

    text -+-> english_review -> summary -+-> followup_message
          +-> language ------------------+
    """
    return [
        Step(
            TRANSLATE_TO_ENGLISH_TEMPLATE, model, "english_review", {"text": text_col}
        ),
        Step(SUMMARIZE_TEMPLATE, model, "summary", {"text": "english_review"}),
        Step(DETECT_LANGUAGE_TEMPLATE, model, "language", {"text": text_col}),
        Step(FOLLOWUP_TEMPLATE, model, "followup_message"),
    ]
