"""Personal data (PII) detection using four regex rules, plus boosted trees that score looser candidate matches."""

import re
from collections.abc import Sequence
from functools import cache
from operator import eq

import numpy as np

from promptmill.llm.sensitive.boosting import N_BINS, BoostedTrees
from promptmill.llm.sensitive.detection import (
    Candidate,
    Detector,
    LabelledText,
    Patterns,
    Scorer,
    Span,
)
from promptmill.llm.sensitive.examples import generate_personal_data_examples
from promptmill.llm.sensitive.personal_patterns import (
    KINDS,
    iban_remainder,
    passes_luhn,
    proposals,
    rule_spans,
)

# Keywords that indicate the type of a nearby value, grouped by topic.
_CONTEXT_KEYWORDS = (
    "call phone tel telephone mobile cell fax dial reach contact telefon téléphone teléfono",
    "card visa mastercard amex credit debit paid payment karte carte tarjeta",
    "ssn social security taxpayer insurance",
    "born birth birthday dob geboren née nacimiento",
    "order invoice tracking parcel serial isbn sku ticket ref version build timestamp model part code item",
    "total sum amount price population distance bytes units usd eur km rows views",
    "published updated released posted due expires meeting since until",
    "customer sir madam team all reader friends colleagues diary png jpg svg",
)
_KEYWORD_TO_TOPIC = {
    word: topic
    for topic, keywords in enumerate(_CONTEXT_KEYWORDS)
    for word in keywords.split()
}
_CONTEXT_CHARS = 40
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DIGITS_PATTERN = re.compile("[0-9]+")


def fit_personal_data_detector(
    examples: Sequence[LabelledText], recall: float = 0.98
) -> Detector:
    """Train a detector on texts whose personal data is labelled with exact spans and one of ``KINDS``.

    Each kind's threshold is calibrated to reach ``recall`` on held-out positive candidates.
    Matches from ``rule_spans`` are always reported.
    """
    return Detector.fit(
        Patterns(KINDS, rule_spans, proposals), examples, eq, _train_scorer, recall
    )


@cache
def default_personal_data_detector() -> Detector:
    """Return the detector trained on the built-in synthetic examples."""
    return fit_personal_data_detector(generate_personal_data_examples(8000))


def _train_scorer(candidates: Sequence[Candidate], labels: np.ndarray) -> Scorer:
    model = BoostedTrees.fit(_extract_features(candidates), labels)
    return lambda new_candidates: model.logits(_extract_features(new_candidates))


def _extract_features(candidates: Sequence[Candidate]) -> np.ndarray:
    return np.array(
        [
            _extract_format_features(text, span) + _extract_context_features(text, span)
            for text, span in candidates
        ]
    )


def _extract_format_features(text: str, span: Span) -> list[int]:
    kind = span.kind
    value = text[span.start : span.end]
    digit_groups = _DIGITS_PATTERN.findall(value) or [""]
    lengths = list(map(len, digit_groups))
    has_valid_checksum = (
        passes_luhn(value)
        if kind == "card"
        else kind == "iban" and iban_remainder(value) == 1
    )
    return [
        *(kind == known_kind for known_kind in KINDS),
        *(
            len(value),
            len(lengths),
            sum(lengths),
            lengths[0],
            lengths[-1],
            min(lengths),
            max(lengths),
        ),
        *map(value.count, " -.(/:+"),
        int(digit_groups[0][:1] or 10),
        digit_groups[0][:2] in ("19", "20"),
        "::" in value,
        has_valid_checksum,
        any(word in _KEYWORD_TO_TOPIC for word in _WORD_PATTERN.findall(value.lower())),
    ]


def _extract_context_features(text: str, span: Span) -> list[int]:
    """Encode the context on each side of the span.

    The features are the classes of the two adjacent characters and the distance in words to the nearest keyword.
    The distance is stored in the slot for that keyword's topic; all other topics get ``N_BINS``.
    """
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()
    features = [
        _character_class(character)
        for character in (before[-2:-1], before[-1:], after[:1], after[1:2])
    ]
    for words in (
        _WORD_PATTERN.findall(before)[::-1],
        _WORD_PATTERN.findall(after)[:1],
    ):
        topics = list(map(_KEYWORD_TO_TOPIC.get, words))
        distances = [
            topics.index(topic) if topic in topics else N_BINS
            for topic in range(len(_CONTEXT_KEYWORDS))
        ]
        features += [
            distance if distance == min(distances) else N_BINS for distance in distances
        ]
    return features


def _character_class(character: str) -> int:
    if not character.strip():
        return 0
    return (
        4
        if character.isdigit()
        else 3 if character.isalpha() else 2 if character in "-+/()" else 1
    )
