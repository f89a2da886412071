"""Text classifiers trained on labelled rows, avoiding an LLM call per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.text import distinct_terms
from promptmill.operators.hot_keys import skew_safe_join, repartition_for_compute
from promptmill.sources.storage import checkpoint
from promptmill.sources.stored import StoredTable

# Added to every text to carry the label prior. Real terms are never empty, so it cannot collide with one.
_BIAS_TERM = ""
# Weights are fixed-point integers (millionths), so sums do not depend on aggregation order.
_WEIGHT_SCALE = 1e6


class TextClassifier:
    """Naive Bayes over a text's distinct terms, stored at ``path`` as a ``weight`` per ``term`` and ``label``.

    Term counts are normalized to the same total per label, so unseen terms do not favour any label. The model
    is a table, so there is no limit on vocabulary size or number of labels.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._weights = StoredTable(spark, f"{path}/weights")

    def train(
        self, train_df: DataFrame, text_col: str, label_col: str, balanced: bool = False
    ) -> None:
        """Train on rows with a non-null text and label. The new model takes effect only once fully written.

        The prior favours more frequent labels, unless ``balanced`` is set to give rare labels comparable weight.
        """
        labelled_df = train_df.select(
            F.col(text_col).alias("text"), F.col(label_col).alias("label")
        ).dropna()
        term_counts_df = checkpoint(
            labelled_df.select("label", _explode_terms("text"))
            .groupBy("label", "term")
            .count()
        )
        is_word = F.col("term") != _BIAS_TERM
        label_totals_df = term_counts_df.groupBy("label").agg(
            (F.sum(F.col("count") * is_word.cast("int")) + 1).alias("volume")
        )
        normalized_count = (
            F.col("count")
            * F.lit(label_totals_df.agg(F.avg("volume")).first()[0])
            / F.col("volume")
        )
        weight = (
            F.log1p(
                F.when(is_word | F.lit(balanced), normalized_count).otherwise(
                    F.col("count")
                )
            )
            * _WEIGHT_SCALE
        )
        joined_df = skew_safe_join(term_counts_df, label_totals_df, ["label"], ["term"])
        self._weights.replace(
            joined_df.select("term", "label", weight.cast("bigint").alias("weight"))
        )

    def predict(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add each text's predicted label, or null if the text is null or the stored model is empty.

        Duplicate texts are scored once, and ties go to the label that sorts first.
        """
        keyed_df = df.withColumn("_text", F.unhex(F.md5(text_col)))
        texts_df = (
            keyed_df.select("_text", F.col(text_col).alias("text")).dropna().distinct()
        )
        terms_df = repartition_for_compute(texts_df, ["_text"]).select(
            "_text", _explode_terms("text")
        )
        term_weights_df = skew_safe_join(
            terms_df, self._weights.read(), ["term"], ["_text"]
        ).filter(F.col("weight").isNotNull())
        scores_df = term_weights_df.groupBy("_text", "label").agg(
            (-F.sum("weight")).alias("cost")
        )
        predictions_df = scores_df.groupBy("_text").agg(
            F.min(F.struct("cost", "label"))["label"].alias("_label")
        )
        labelled_df = skew_safe_join(keyed_df, predictions_df, ["_text"], df.columns)
        return labelled_df.withColumn(output_col, F.col("_label")).drop(
            "_text", "_label"
        )


def _explode_terms(text_col: str) -> Column:
    return F.explode(F.array_append(distinct_terms(F.col(text_col)), _BIAS_TERM)).alias(
        "term"
    )
