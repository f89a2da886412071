"""Load table rows as documents (id, text and metadata) and count their tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.columns import require_columns
from promptmill.models.tokenizers import WORD_TOKENIZER, Tokenizer


def load_documents(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Convert a DataFrame to ``doc_id``, ``page_content`` and a ``metadata`` struct of its other columns.

    Values and types are unchanged. ``metadata`` is omitted if there are no other columns.
    """
    require_columns(df, [id_col, content_col])
    columns = [F.col(id_col).alias("doc_id"), F.col(content_col).alias("page_content")]
    metadata_cols = df.drop(id_col, content_col).columns
    if metadata_cols:
        columns.append(
            F.struct(*(f"`{name}`" for name in metadata_cols)).alias("metadata")
        )
    return df.select(columns)


def count_tokens(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each text."""
    return df.withColumn(output_col, tokenizer.count(F.col(text_col)))
