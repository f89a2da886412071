"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.frames import bind, unique_column_name, sanitize_text
from promptmill.operators.hot_keys import MAX_BROADCAST_ROWS, skew_safe_join
from promptmill.sources.storage import checkpoint, checkpoint_and_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_Verdict = dict[str, Column]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks and boilerplate detection.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in repeated trigrams. A line is boilerplate for a host if it appears in more than
    ``max_line_documents`` of that host's distinct texts. A short line (fewer than ``long_line_words`` words and
    ``long_line_chars`` characters) can repeat by chance, so it must also appear in more than ``max_line_share``
    of them. After boilerplate removal, a document is too short if fewer than ``min_words_left`` words or less
    than ``min_percent_left`` of its original words remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.001
    min_words_left: int = 20
    min_percent_left: int = 20
    long_line_words: int = 5
    long_line_chars: int = 40


def assess_quality(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and check results to every row.

    Adds the fields of ``compute_text_metrics``, plus ``base_failed``, ``n_removed_lines``, ``n_removed_words``,
    ``clean_text`` and ``kept`` (passes the base checks and is long enough after cleaning). Texts are shuffled
    only if a text column is used.

    Lines are compared after lower-casing, replacing every number with 0 and collapsing whitespace. Blank lines
    are preserved. Exact duplicates and repeated rows count as one text, so duplication does not turn a document
    into boilerplate; each still gets its own output row. Null hosts are grouped together, ids may be null or
    duplicated, and null text is treated as empty and fails.

    Near-duplicates would otherwise all lose their shared lines and become too short. So if a line is within its
    threshold when those too-short texts are counted as one, it is preserved in a canonical document: the one
    with the smallest id among those that pass with such lines preserved.
    """
    return _apply_quality_rules(
        documents,
        id_col,
        text_col,
        host_col,
        rules,
        lambda df, verdict: df.withColumns(verdict),
    )


def filter_by_quality(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with boilerplate removed and all other columns unchanged."""

    def filter_and_clean(df: DataFrame, verdict: _Verdict) -> DataFrame:
        return df.filter(verdict["kept"]).withColumn(text_col, verdict["clean_text"])

    return _apply_quality_rules(
        documents, id_col, text_col, host_col, rules, filter_and_clean
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, with words delimited by ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_dup_lines": bind(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, keeping the cost at O(n log n)."""

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, 3)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                F.get(trigrams, index - 1)["words"], F.get(trigrams, index + 1)["words"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return bind(
        F.sort_array(F.transform(_find_repeat_candidates(words), build_trigram)),
        count_covered_words,
    )


def _find_repeat_candidates(words: Column) -> Column:
    """Return the start offsets of trigrams that share a 32-bit hash.

    The hash and offset are packed into a single long, which is cheap to sort.
    """

    def extract_candidate_starts(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, index: Column) -> Column:
            prev_diff, next_diff = (
                F.shiftright(key.bitwiseXOR(F.get(keys, index + step)), 32)
                for step in (-1, 1)
            )
            return (prev_diff == 0) | (next_diff == 0)

        return F.transform(
            F.filter(keys, has_duplicate_hash),
            lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
        )

    trigrams = F.arrays_zip(
        *(F.slice(words, start, F.size(words)) for start in (1, 2, 3))
    )
    keys = F.transform(
        trigrams,
        lambda trigram, start: F.shiftleft(F.xxhash64(trigram), 32).bitwiseOR(start),
    )
    return bind(F.sort_array(keys), extract_candidate_starts)


def _apply_quality_rules(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    host_col: str,
    rules: QualityRules,
    apply_verdict: Callable[[DataFrame, _Verdict], DataFrame],
) -> DataFrame:
    """Add metrics and boilerplate lines as temporary columns, call ``apply_verdict``, then drop those columns."""
    text = sanitize_text(text_col)
    join_key = F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(host_col).alias("host"),
        F.xxhash64(text).alias("text"),
    )
    boilerplate = _find_boilerplate_lines(
        documents.select(join_key.alias("document"), text.alias("body")), rules
    )

    metrics_col = unique_column_name(documents, "_own")
    boilerplate_col = unique_column_name(documents, "_found")
    with_metrics = documents.withColumn(
        metrics_col,
        F.struct(
            join_key.alias("document"), compute_text_metrics(text).alias("measures")
        ),
    )
    boilerplate = boilerplate.select(F.struct("*").alias(boilerplate_col))
    joined = with_metrics.join(
        boilerplate,
        F.col(metrics_col)["document"] == F.col(boilerplate_col)["document"],
        "left",
    )
    removed_lines = F.coalesce(F.col(boilerplate_col)["lines"], F.array())
    return apply_verdict(
        joined,
        _build_verdict(text, F.col(metrics_col)["measures"], removed_lines, rules),
    ).drop(metrics_col, boilerplate_col)


def _hash_lines(text: Column, rules: QualityRules) -> Column:
    def normalise(line: Column) -> Column:
        return F.trim(
            F.regexp_replace(
                F.regexp_replace(F.lower(line), "[0-9]+", "0"),
                _IRREGULAR_WHITESPACE_PATTERN,
                " ",
            )
        )

    def build_line_struct(line: Column) -> Column:
        n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        n_words = F.when(line == "", 0).otherwise(n_spaces + 1)
        is_long = (n_words >= rules.long_line_words) | (
            F.length(line) >= rules.long_line_chars
        )
        return F.struct(
            F.xxhash64(line).alias("line"),
            n_words.alias("n_words"),
            is_long.alias("is_long"),
        )

    return F.transform(F.transform(F.split(text, "\n"), normalise), build_line_struct)


def _find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers and word counts of the boilerplate ``lines`` in each ``document`` that has any."""
    repeated_lines = checkpoint(_find_repeated_lines(texts, rules))
    boilerplate = skew_safe_join(
        repeated_lines,
        _select_canonical_documents(repeated_lines, texts, rules),
        ["host", "line"],
        ["document"],
    )
    boilerplate = boilerplate.filter(~F.col("text").eqNullSafe(F.col("keeper")))
    return boilerplate.groupBy("document").agg(
        F.collect_set(F.struct("line_no", "n_words")).alias("lines")
    )


def _find_repeated_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return all occurrences of lines above their document frequency threshold, with the difference as ``excess``."""
    hashed = checkpoint(
        texts.select("document", _hash_lines(F.col("body"), rules).alias("lines"))
    )
    hashed = hashed.select(
        "*",
        "document.host",
        "document.text",
        _array_sum(F.col("lines.n_words")).alias("n_in_text"),
    )
    document_cols = ("document", "host", "text", "n_in_text")
    lines = hashed.select(
        *document_cols, F.posexplode("lines").alias("line_no", "facts")
    )
    lines = lines.select(*document_cols, "line_no", "facts.*").filter("n_words > 0")

    host_counts = hashed.groupBy("host").agg(
        F.count_distinct("text").alias("n_on_host")
    )
    line_counts = lines.groupBy("host", "line", "is_long").agg(
        F.count_distinct("text").alias("n_documents")
    )
    frequent_lines = skew_safe_join(
        line_counts.filter(F.col("n_documents") > rules.max_line_documents),
        host_counts,
        ["host"],
        ["line"],
    )
    short_line_limit = F.when(
        ~F.col("is_long"), F.floor(rules.max_line_share * F.col("n_on_host"))
    )
    excess = F.col("n_documents") - F.greatest(
        F.lit(rules.max_line_documents), short_line_limit
    )
    over_limit = frequent_lines.select("host", "line", excess.alias("excess")).filter(
        "excess > 0"
    )
    return skew_safe_join(
        lines.drop("is_long"), over_limit, ["host", "line"], ["document"]
    ).filter("excess IS NOT NULL")


def _select_canonical_documents(
    repeated_lines: DataFrame, texts: DataFrame, rules: QualityRules
) -> DataFrame:
    """For each line above its threshold only due to near-duplicates, select the text that retains it (``keeper``)."""
    document_cols = ["document", "host", "text", "n_in_text"]
    removals = repeated_lines.groupBy(document_cols).agg(
        F.collect_set(F.struct("line_no", "line", "n_words", "excess")).alias("lost")
    )
    too_short = removals.filter(
        _is_too_short_after_cleaning(
            F.col("n_in_text"), _array_sum(F.col("lost.n_words")), rules
        )
    )
    removed_lines = checkpoint(too_short).select(*document_cols, F.inline("lost"))

    line_counts = removed_lines.groupBy("host", "line", "excess").agg(
        F.count_distinct("text").alias("n_copies")
    )
    removed_lines = skew_safe_join(
        removed_lines,
        line_counts.filter("n_copies > excess").drop("excess"),
        ["host", "line"],
        ["document"],
    )
    is_near_duplicate_line = F.col("n_copies").isNotNull()
    near_duplicates = removed_lines.groupBy(document_cols).agg(
        F.collect_set(F.when(is_near_duplicate_line, F.col("line"))).alias("lines"),
        F.sum(F.when(is_near_duplicate_line, 0).otherwise(F.col("n_words"))).alias(
            "n_lost"
        ),
    )
    candidates = _filter_passing_candidates(
        near_duplicates.filter(
            ~_is_too_short_after_cleaning(F.col("n_in_text"), F.col("n_lost"), rules)
        ),
        texts,
        rules,
    )
    candidate_lines = candidates.select(
        "document", "host", F.explode("lines").alias("line")
    )
    return candidate_lines.groupBy("host", "line").agg(
        F.min("document")["text"].alias("keeper")
    )


def _filter_passing_candidates(
    candidates: DataFrame, texts: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the candidates that pass the base checks.

    If there are few enough candidates to broadcast, metrics are computed only for their texts.
    """
    candidates, n_candidates = checkpoint_and_count(candidates)
    if n_candidates <= MAX_BROADCAST_ROWS:
        texts = texts.join(
            F.broadcast(candidates.select("document")), "document", "left_semi"
        )
    failed = bind(
        compute_text_metrics(F.col("body")),
        lambda metrics: _fails_base_checks(metrics, rules),
    )
    check_results = checkpoint(texts.select("document", failed.alias("failed")))
    return candidates.join(
        check_results.filter("failed").distinct(), "document", "left_anti"
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _fails_base_checks(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    return (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )


def _is_too_short_after_cleaning(
    n_words: Column, n_removed_words: Column, rules: QualityRules
) -> Column:
    n_remaining = n_words - n_removed_words
    return (n_remaining < rules.min_words_left) | (
        100 * n_remaining < rules.min_percent_left * n_words
    )


def _build_verdict(
    text: Column, metrics: Column, removed_lines: Column, rules: QualityRules
) -> _Verdict:
    def remove_boilerplate(lines: Column) -> Column:
        retained_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines["line_no"]
        )
        return F.array_join(
            F.transform(retained_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    n_removed_words = _array_sum(removed_lines["n_words"])
    failed = _fails_base_checks(metrics, rules)
    too_short = _is_too_short_after_cleaning(metrics["n_words"], n_removed_words, rules)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return {
        **{name: metrics[name] for name in metric_names},
        "base_failed": failed,
        # With AND, Spark would split the predicate and push one half below the join, recomputing the text metrics.
        "kept": ~F.greatest(failed, too_short),
        "n_removed_lines": F.size(removed_lines).cast("long"),
        "n_removed_words": n_removed_words,
        "clean_text": F.when(F.size(removed_lines) == 0, text).otherwise(
            bind(F.split(text, "\n"), remove_boilerplate)
        ),
    }
