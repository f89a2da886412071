"""Column expressions for similarity scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals are ties, so floating-point summation order does not affect rankings.
SCORE_DECIMALS = 6


def round_score(score: Column) -> Column:
    """Round a score to the precision used for rankings and thresholds."""
    return F.round(score, SCORE_DECIMALS)


def cosine_similarity(left: str, right: str, dimension: int) -> Column:
    """Compute the cosine similarity of two vector columns in double precision.

    Returns null if either vector has the wrong dimension, contains a null or non-finite value, or is all zeros.
    """

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    score = F.nanvl(
        F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right))),
        F.lit(None),
    )
    return F.when((F.size(left) == dimension) & (F.size(right) == dimension), score)
