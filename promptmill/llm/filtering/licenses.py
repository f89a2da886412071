"""Licence detection by template matching, using the Dice coefficient of word bigrams."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.columns import create_single_row_df
from promptmill.llm.filtering.license_templates import (
    DISTINCTIVE_PHRASES,
    NAME_PHRASES,
    TEMPLATES,
)
from promptmill.llm.frames import bind, sanitize_text, with_struct_fields

MAX_TEMPLATE_CHARS = 4 << 20
# Paragraph, line and sentence delimiters. Paragraphs end at a line without letters or digits, such as an empty comment.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s")

_TEMPLATE_SCHEMA = (
    "struct<license string, n_words int, fewest_shared int, bigrams array<string>, "
    "landmarks array<string>, places array<int>, names array<string>, hallmarks array<string>>"
)


def scan_licenses(
    documents: DataFrame,
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
    name_phrases: Mapping[str, Sequence[str]] = NAME_PHRASES,
    distinctive_phrases: Mapping[str, Sequence[str]] = DISTINCTIVE_PHRASES,
) -> DataFrame:
    """Match each document against the ``(license, text)`` templates and add the results, without a shuffle.

    The full text and each of its paragraphs, lines and sentences is normalised to lower-case letters and digits
    and matched to the most similar template with a Dice coefficient of at least ``min_dice``. Ties go to the
    longer match, then to the licence name that sorts first. ``matches`` has one ``(license, dice, n_shared)``
    entry per licence, ordered by descending shared bigram count. The ``license`` and ``dice`` columns hold the
    top match. For null, empty or unmatched text, they are null and ``matches`` is empty.

    Licence text embedded in other text is detected with template-sized windows, aligned on each occurrence of
    the template's rarest bigrams. Notices differ mainly in the licence name, so a window must contain all of the
    licence's ``name_phrases`` that appear in its template. A window is dropped if a higher-scoring one overlaps
    most of it. Full licence texts can also be nearly identical, so a template containing any of its licence's
    ``distinctive_phrases`` only matches documents that also contain those phrases.

    Templates are embedded in the query plan, so their total length is limited to ``MAX_TEMPLATE_CHARS``.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared_templates = _prepare_templates(
        documents.sparkSession, templates, name_phrases, distinctive_phrases, min_dice
    )
    anchor_words = sorted(
        {
            word
            for template in prepared_templates
            for word in _select_anchor_words(template)
        }
    )
    template_array = _array_literal(prepared_templates, _TEMPLATE_SCHEMA)
    template_bigrams = _array_literal(
        sorted(
            {
                bigram
                for template in prepared_templates
                for bigram in template["bigrams"]
            }
        ),
        "string",
    )

    def has_anchor_word(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchor_words))

    def find_matches(text: Column) -> Column:
        def match_words(words: Column) -> Column:
            def match_candidates(candidates: Column) -> Column:
                matches = F.concat(
                    _match_passages(text, candidates, min_dice),
                    _match_sliding_windows(words, candidates, min_dice),
                )
                return F.when(F.size(candidates) > 0, _best_per_license(matches))

            return F.coalesce(
                F.when(
                    has_anchor_word(words),
                    bind(
                        _filter_candidate_templates(
                            words, template_array, template_bigrams
                        ),
                        match_candidates,
                    ),
                ),
                F.array(),
            )

        return bind(_extract_words(text), match_words)

    def build_result(matches: Column) -> Column:
        best_match = F.get(matches, 0)
        return F.struct(
            best_match["license"].alias("license"),
            best_match["dice"].alias("dice"),
            matches.alias("matches"),
        )

    return with_struct_fields(
        documents,
        bind(
            bind(_normalise_text(sanitize_text(text_col)), find_matches), build_result
        ),
    )


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _extract_words(normalised: Column) -> Column:
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def _all_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, index: F.concat_ws(" ", words[index], word)
    )


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_all_bigrams(words))


def _has_phrases(words: Column, phrases: Column) -> Column:
    return F.forall(
        phrases,
        lambda phrase: F.concat_ws(" ", F.lit(""), words, F.lit("")).contains(phrase),
    )


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _prepare_templates(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    name_phrases: Mapping[str, Sequence[str]],
    distinctive_phrases: Mapping[str, Sequence[str]],
    min_dice: float,
) -> list[dict]:
    """Convert templates to ``_TEMPLATE_SCHEMA`` records, tokenized with the same expressions as the documents."""
    if (
        not 0
        < sum(len(template_text) for _, template_text in templates)
        <= MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    texts = [template_text for _, template_text in templates]
    texts += [
        phrase
        for phrases in (*name_phrases.values(), *distinctive_phrases.values())
        for phrase in phrases
    ]
    (tokenized_texts,) = create_single_row_df(
        spark,
        all=F.transform(
            _array_literal(texts, "string"),
            lambda t: _extract_words(_normalise_text(t)),
        ),
    ).first()
    words_by_text = dict(zip(texts, tokenized_texts))
    padded_texts = {
        text: f" {' '.join(words)} " for text, words in words_by_text.items()
    }

    def find_contained_phrases(phrases: Sequence[str], template_text: str) -> list[str]:
        return [
            padded_texts[phrase]
            for phrase in phrases
            if padded_texts[phrase] in padded_texts[template_text]
        ]

    def build_record(license_id: str, template_text: str) -> dict:
        bigrams = [" ".join(pair) for pair in pairwise(words_by_text[template_text])]
        if not bigrams:
            raise ValueError("Every template needs two words at least")
        counts = Counter(bigrams)
        n_distinct = len(counts)
        min_count = min(counts.values())
        rare_bigram_offsets = {
            bigram: offset
            for offset, bigram in enumerate(bigrams)
            if counts[bigram] == min_count
        }
        return {
            "license": license_id,
            "n_words": len(words_by_text[template_text]),
            "fewest_shared": next(
                n_shared
                for n_shared in range(1, n_distinct + 1)
                if 2 * n_shared / (n_shared + n_distinct) >= min_dice
            ),
            "bigrams": list(counts),
            "landmarks": list(rare_bigram_offsets),
            "places": list(rare_bigram_offsets.values()),
            "names": find_contained_phrases(
                name_phrases.get(license_id, ()), template_text
            ),
            "hallmarks": find_contained_phrases(
                distinctive_phrases.get(license_id, ()), template_text
            ),
        }

    return [
        build_record(license_id, template_text)
        for license_id, template_text in templates
    ]


def _select_anchor_words(template: dict) -> list[str]:
    """Select prefilter words such that every match contains at least one.

    A match can miss only a limited number of bigrams. Longer words are preferred because they are rarer.
    """
    longer_words = sorted(
        (max(bigram.split(" "), key=len) for bigram in template["bigrams"]),
        key=len,
        reverse=True,
    )
    return longer_words[: len(longer_words) - template["fewest_shared"] + 1]


def _filter_candidate_templates(
    words: Column, templates: Column, template_bigrams: Column
) -> Column:
    """Return templates that share enough bigrams with the text to match and whose distinctive phrases it contains."""

    def filter_templates(shared_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_shared = template["fewest_shared"]
            return (F.size(shared_bigrams) >= min_shared) & (
                F.size(F.array_intersect(shared_bigrams, template["bigrams"]))
                >= min_shared
            )

        return F.filter(
            F.filter(templates, has_min_overlap),
            lambda template: _has_phrases(words, template["hallmarks"]),
        )

    return bind(
        F.array_intersect(template_bigrams, _all_bigrams(words)), filter_templates
    )


def _match_passages(text: Column, templates: Column, min_dice: float) -> Column:
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *(F.split(text, delimiter) for delimiter in PASSAGE_DELIMITERS),
        )
    )
    passage_bigrams = F.transform(
        F.transform(passages, _extract_words), _distinct_bigrams
    )
    return F.flatten(
        F.transform(
            passage_bigrams,
            lambda bigrams: _find_best_match(bigrams, templates, min_dice),
        )
    )


def _match_sliding_windows(words: Column, templates: Column, min_dice: float) -> Column:
    def match_templates(bigrams: Column) -> Column:
        return F.flatten(
            F.transform(
                templates,
                lambda template: _find_matching_windows(
                    words, bigrams, template, min_dice
                ),
            )
        )

    return bind(
        F.sort_array(bind(_all_bigrams(words), match_templates)),
        _suppress_overlapping_windows,
    )["match"]


def _find_matching_windows(
    words: Column, text_bigrams: Column, template: Column, min_dice: float
) -> Column:
    """Return ``(start, end, match)`` for each window that matches the template."""

    def align_window_start(bigram: Column, index: Column) -> Column:
        return index - F.get(
            template["places"],
            (F.array_position(template["landmarks"], bigram) - 1).cast("int"),
        )

    def clamp_start(start: Column) -> Column:
        return F.greatest(F.least(start, F.size(words) - template["n_words"]), F.lit(0))

    def evaluate_window_at(start: Column) -> Column:
        def match_window(window: Column) -> Column:
            matches = bind(
                _distinct_bigrams(window),
                lambda bigrams: _find_best_match(bigrams, F.array(template), min_dice),
            )
            return F.when(_has_phrases(window, template["names"]), F.get(matches, 0))

        match = bind(F.slice(words, start + 1, template["n_words"]), match_window)
        return F.struct(
            start.alias("start"),
            (start + template["n_words"]).alias("end"),
            match.alias("match"),
        )

    starts = F.array_distinct(
        F.transform(
            F.filter(F.transform(text_bigrams, align_window_start), F.isnotnull),
            clamp_start,
        )
    )
    return F.filter(
        F.transform(starts, evaluate_window_at),
        lambda window: window["match"].isNotNull(),
    )


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Drop a window if a higher-scoring one overlaps more than half of it. ``windows`` must be sorted by start."""

    def score(window: Column) -> Column:
        return F.struct(
            window["match"]["dice"].alias("dice"),
            window["match"]["n_shared"].alias("n_shared"),
        )

    def suppresses(other: Column, window: Column) -> Column:
        overlap = F.least(window["end"], other["end"]) - F.greatest(
            window["start"], other["start"]
        )
        return (2 * overlap > window["end"] - window["start"]) & (
            score(other) > score(window)
        )

    def suppress_within_radius(radius: Column) -> Column:
        def should_keep(window: Column, index: Column) -> Column:
            neighbours = F.slice(
                windows, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return ~F.exists(neighbours, lambda other: suppresses(other, window))

        return F.filter(windows, should_keep)

    # Overlapping windows start less than the maximum window length apart, which bounds the search radius in the array.
    def find_search_radius(max_length: Column) -> Column:
        def is_sufficient(radius: Column) -> Column:
            shifted_windows = F.slice(windows, radius + 1, F.size(windows))
            gaps = F.transform(
                shifted_windows,
                lambda window, index: window["start"] - windows[index]["start"],
            )
            return F.forall(gaps, lambda gap: gap >= max_length)

        return F.least(
            F.array_min(F.filter(F.lit([4**n for n in range(15)]), is_sufficient)),
            F.size(windows),
        )

    max_length = F.array_max(
        F.transform(windows, lambda window: window["end"] - window["start"])
    )
    return bind(bind(max_length, find_search_radius), suppress_within_radius)


def _find_best_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the best match as a single-element array, or an empty array if no template reaches ``min_dice``."""

    def dice(n_shared: Column, template: Column) -> Column:
        return 2 * n_shared / (F.size(bigrams) + F.size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            dice(F.least(F.size(bigrams), F.size(template["bigrams"])), template)
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        def build_match(n_shared: Column) -> Column:
            license_id = template["license"].alias("license")
            return F.struct(
                license_id,
                dice(n_shared, template).alias("dice"),
                n_shared.alias("n_shared"),
            )

        return bind(
            F.size(F.array_intersect(bigrams, template["bigrams"])), build_match
        )

    matches = F.filter(
        F.transform(F.filter(templates, passes_size_filter), score_template),
        lambda match: match["dice"] >= min_dice,
    )
    return F.slice(_sort_matches(matches, "dice", "n_shared"), 1, 1)


def _best_per_license(matches: Column) -> Column:
    def deduplicate_by_license(sorted_matches: Column) -> Column:
        license_ids = sorted_matches["license"]
        return F.transform(
            F.array_distinct(license_ids),
            lambda license_id: sorted_matches[
                F.array_position(license_ids, license_id) - 1
            ],
        )

    return bind(_sort_matches(matches, "n_shared", "dice"), deduplicate_by_license)


def _sort_matches(matches: Column, *sort_fields: str) -> Column:
    def with_sort_key(match: Column) -> Column:
        return F.struct(
            *((-match[field]).alias(field) for field in sort_fields),
            match.alias("match"),
        )

    return F.sort_array(F.transform(matches, with_sort_key))["match"]
