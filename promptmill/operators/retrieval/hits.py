"""Ranking and enrichment of the scored pairs produced by search tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.scores import round_score
from promptmill.operators.hot_keys import hint_build_side, top_n_per_key


def rank_hits(
    pairs: DataFrame, query_keys: Sequence[str], index_keys: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` pairs per query, with the query keys, 1-based ``rank``, index keys and ``score``."""
    ranked_df = top_n_per_key(
        pairs, query_keys, [round_score(F.col("score")).desc(), *index_keys], k
    )
    return ranked_df.select(*query_keys, "rank", *index_keys, "score")


def enrich_hits(
    hits: DataFrame,
    max_hits: int,
    lookup_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from ``lookup_df`` to the hits with an inner join.

    ``lookup_df`` is never sorted, and is not shuffled when there are few hits.
    """
    if not columns:
        return hits
    joined_df = hint_build_side(hits, keys, max_hits).join(
        lookup_df.select(*keys, *columns), list(keys)
    )
    return joined_df.select(*hits.columns, *columns)
