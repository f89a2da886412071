"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only these characters count as whitespace; non-breaking and other Unicode spaces are treated as text.
WHITESPACE = " \t\r\n"
WORD_PATTERN = f"[^{WHITESPACE}]+"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def distinct_terms(text: Column) -> Column:
    """Extract the distinct alphanumeric terms from the lowercased text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def concat_ordered(text_col: str, order_col: str, separator: str) -> Column:
    """Concatenate a group's non-null texts, sorted by ``order_col``. Returns null if there are none."""
    entry = F.when(F.col(text_col).isNotNull(), F.struct(order_col, text_col))
    return F.when(
        F.count(text_col) > 0,
        F.array_join(F.sort_array(F.collect_list(entry))[text_col], separator),
    )
